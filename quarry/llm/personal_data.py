"""Personal data in texts, found by weak supervision.

Fixed patterns give spans that always count: e-mail addresses, IP addresses, payment cards and phone
numbers. Looser patterns give further candidates. No candidate has a label; instead several labelers
vote on each one: its pattern, lists of known endings and prefixes, and the words around it.
Expectation-maximisation estimates how reliable each labeler is and how likely each candidate is
personal. A span classifier is trained on these likelihoods and decides on the loose candidates.

Votes and features take few values, so the corpus is summed up as a count for each combination; all
candidates are covered and the driver only sees that small table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import sent_if_small, stored
from quarry.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")

_HINT = re.compile(r"[0-9@]|\[at\]|\(at\)")
_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = (
    ("email", re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?"
                         r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}){1,8}")),
    ("phone", re.compile(r"(?<![0-9+.-])(?<![0-9+)] )\(?[0-9]{2,4}\)?[ -][0-9]{3}[ -][0-9]{4}"
                         r"(?![0-9]| ?-?[0-9])")),
)

# Endings of addresses and calling codes that are in wide use.
KNOWN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "eu"}
KNOWN_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "44", "49", "61", "81", "86", "91")
PERSONAL_WORDS = re.compile(r"mail|contact|write to|phone|call|tel|mobile|fax|card|visa|pay|host|address"
                            r"|login|from", re.I)
OTHER_WORDS = re.compile(r"version|licen[cs]e|token|hash|key|isbn|order|item|page|section|figure|=", re.I)
_AROUND = 40
LABELERS = 5


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that payment cards carry."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            done = m.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of what the fixed patterns find, in order."""
    spans = [(0, *s) for s in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_small, m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return spans


def _loose_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    found = []
    taken = sorted((start, end) for _, start, end in base)
    for kind, pattern in _LOOSE:
        for m in pattern.finditer(text):
            if not any(start < m.end() and m.start() < end for start, end in taken):
                found.append((KINDS.index(kind), *m.span()))
    return found


def _describe(text: str, kind: int, start: int, end: int, fixed: bool) -> tuple[int, int]:
    """Votes, two bits for each labeler (0 none, 1 against, 2 for), and features as bits."""
    value, before, after = text[start:end], text[max(0, start - _AROUND):start], text[end:end + 12]
    digits = _digits(value)
    whole = not (before[-1:].isalnum() or after[:1].isalnum())
    if kind == 0:
        known = re.split(r"[^A-Za-z0-9]+", value)[-1].lower() in KNOWN_ENDINGS
    elif kind == 3:
        known = digits.startswith(KNOWN_CODES)
    else:
        known = None
    personal, other = bool(PERSONAL_WORDS.search(before)), bool(OTHER_WORDS.search(before))
    votes = (2 if fixed else 0,                              # the fixed pattern
             0 if known is None else 2 if known else 1,      # lists of endings and codes
             2 if personal else 0,                           # words that announce personal data
             1 if other else 0,                              # words that announce something else
             2 if whole else 1)                              # stands alone in the text
    features = (kind == 0, kind == 1, kind == 2, kind == 3, bool(known), personal, other, whole,
                len(digits) >= 9, len(set(digits)) <= 2 and kind != 0)
    return (sum(v << 2 * i for i, v in enumerate(votes)),
            sum(bool(f) << i for i, f in enumerate(features)))


def find_candidates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_code`` and ``found``, all candidates of the whole text; a null one has none."""
    found = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                                ("fixed", pa.bool_()), ("votes", pa.int32()),
                                ("features", pa.int32())]))

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text, spans = text.as_py() or "", []
                if _HINT.search(text):
                    base = base_spans(text)
                    for fixed, group in ((True, base), (False, _loose_spans(text, base))):
                        for span in group:
                            votes, features = _describe(text, *span, fixed)
                            spans.append(dict(zip(("kind", "start", "end"), span), fixed=fixed,
                                              votes=votes, features=features))
                rows.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(rows, found)],
                ["doc_id", "text_code", "found"])

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, text_code long, found array<struct<kind:int,start:long,end:long,fixed:boolean,"
             "votes:int,features:int>>")


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each row of votes (-1, 0 or 1 for each labeler) belongs to personal data.

    Labelers are taken to err independently. ``accuracy[j]`` holds how often labeler j votes for,
    against or not at all on either kind of candidate.
    """
    likely = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - likely), counts * likely])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] * np.ones(len(votes))
        for labeler in votes.T:
            for vote in (-1, 0, 1):
                cast = labeler == vote
                rate = (weight[:, cast].sum(axis=1) + 1) / (weight.sum(axis=1) + 3)
                log[:, cast] += np.log(rate)[:, None]
        likely = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return likely


def train_span_classifier(candidates: DataFrame) -> dict[int, float]:
    """The probability that a candidate with given features is personal, for all that occur."""
    patterns = (candidates.select(F.inline("found")).groupBy("votes", "features").count()
                .orderBy("votes", "features").collect())  # a few hundred combinations exist
    if not patterns:
        return {}
    code, features, counts = np.array(patterns, dtype=np.int64).T
    votes = np.stack([(code >> 2 * i) & 3 for i in range(LABELERS)], axis=1)
    soft = estimate_labels(np.select([votes == 1, votes == 2], [-1, 1], 0), counts.astype(float))
    x = np.column_stack([np.ones(len(features)), *((features >> i) & 1 for i in range(10))])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(3000):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ (share * (p - soft)) + 1e-4 * weights)
    return dict(zip(features.tolist(), (1 / (1 + np.exp(-x @ weights))).tolist()))


def personal_spans(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, fixed) of all personal data, in order.

    Places count characters from 0; the end is exclusive. Every row is returned, repeated ones and those
    without a doc_id too. ``text_code`` is a hash of the text, which tells ``redact`` whose spans they are.
    """
    candidates = stored(find_candidates(documents), "personal-candidates")
    personal = [f for f, p in train_span_classifier(candidates).items() if p >= threshold]
    names = F.array(*map(F.lit, KINDS))
    keep = F.filter("found", lambda s: s["fixed"] | s["features"].isin(personal))
    return candidates.select("doc_id", "text_code", F.transform(F.sort_array(keep), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["fixed"].alias("fixed"))).alias("spans"))


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with each personal span replaced by its kind in angle brackets.

    Texts without personal data stay as they are, null ones included. Equal texts have equal spans, so
    the spans are looked up by text and rows may repeat.
    """
    columns = documents.columns
    cut = F.aggregate(
        F.array_sort(F.col("_spans"), lambda a, b: (a["start"] - b["start"]).cast("int")),
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            F.concat(s["text"], F.substring(F.col("text"), (s["at"] + 1).cast("int"),
                                            F.greatest(x["start"] - s["at"], F.lit(0)).cast("int")),
                     F.lit("<"), F.upper(x["kind"]), F.lit(">")).alias("text"),
            x["end"].alias("at"))),
        lambda s: F.concat(s["text"], F.substring(F.col("text"), (s["at"] + 1).cast("int"),
                                                  F.length("text"))))
    some = (spans.where(F.size("spans") > 0).groupBy(F.col("text_code").alias("_code"))
            .agg(F.first("spans").alias("_spans")))
    return (documents.join(sent_if_small(some), F.xxhash64("text") == F.col("_code"), "left")
            .withColumn("text", F.when(F.col("_code").isNull(), F.col("text")).otherwise(cut))
            .select(*[F.col(f"`{c}`") for c in columns]))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed patterns, all spans."""
    found = personal_spans(load_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_digest(base), 256).alias("base_sha256"),
                        _digest(F.col("spans")).alias("spans"))
