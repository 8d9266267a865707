"""What each quality filter removes, for every order in which the filters could run.

A document is removed by the first filter that it fails. The orders in which this happens at a given step
are those that begin with certain filters, and in lexicographic order these lie side by side. The set of
filters that a document fails is therefore turned into a few intervals of order numbers. Counts are added
at the intervals' ends, and running sums then give the totals of all orders at once.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import load_table

# The filters: too short, too repetitive, too many capitals, odd symbols, and a copy of another text.
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(5))
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
_CAPITAL_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ODD_SYMBOLS = b"#$%&*|"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Parts of the corpus whose totals are worked out together.
_PARTS = 256

TOTALS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_by_text(text: bytes) -> int:
    """The filters that a text fails by itself, as bits; COPY needs the other texts."""
    words = text.split()  # at space and the control characters 9 to 13
    chars = len(text.translate(None, _CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, _CAPITAL_LETTERS))
    return (SHORT * (len(words) < LEAST_WORDS)
            | REPETITIVE * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
            | CAPITALS * (100 * capitals > MOST_CAPITALS_PERCENT * chars)
            | SYMBOLS * (len(text.translate(None, _ODD_SYMBOLS)) < len(text)))


def failed_filters(documents: DataFrame) -> DataFrame:
    """For each row: doc_id, part (its source, or an empty text) and failed (bits of the filters).

    A text is a copy if a smaller doc_id has the same one. Null texts count as empty. A row without a
    doc_id is no copy and makes none; nor do rows that share a doc_id make each other copies.
    """
    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([failed_by_text(t) for t in texts], pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                ["doc_id", "part", "failed", "content"])

    found = stored(documents.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
        F.col("text").cast("binary")).mapInArrow(
            run, "doc_id long, part string, failed int, content binary"), "failed-filters")
    # Joined on content and id together, so that many copies of one text are spread over the tasks.
    first = (found.where("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("copy", F.lit(0)))
    known = found.where("doc_id is not null").join(first, ["content", "doc_id"], "left")
    copy = F.coalesce("copy", F.lit(COPY))
    return (known.select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))
            .union(found.where("doc_id is null").select("doc_id", "part", "failed")))


@functools.cache
def orders(filters: int) -> np.ndarray:
    """All orders of the filters, in lexicographic order: which filter runs at each step."""
    return np.array(list(itertools.permutations(range(filters))), dtype=np.int64)


@functools.cache
def removal_ends(filters: int) -> np.ndarray:
    """By failed filters, step and order number: +1 where an interval of removals begins, -1 after it.

    The orders that begin with the same filters are one interval, found from its number among all
    beginnings of that length.
    """
    ends = np.zeros((1 << filters, filters, math.factorial(filters) + 1), dtype=np.int64)
    masks = np.arange(1 << filters)
    for step in range(filters):
        length = math.factorial(filters - step - 1)
        for number, begin in enumerate(itertools.permutations(range(filters), step + 1)):
            before = sum(1 << f for f in begin[:-1])
            removed = (masks & before == 0) & (masks >> begin[-1] & 1 == 1)
            ends[removed, step, number * length] += 1
            ends[removed, step, (number + 1) * length] -= 1
    return ends


def order_totals(counts: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """Totals by part, order and step.

    ``counts`` holds, by part and failed filters, the number of documents and of good and toxic ones.
    """
    changes = np.tensordot(counts, removal_ends(filters), axes=([1], [0]))
    removed, good, toxic = np.moveaxis(np.cumsum(changes, axis=3)[..., :-1], 1, 0).swapaxes(2, 3)
    own, masks = orders(filters), np.arange(1 << filters)
    documents = counts[:, :, 0]
    failing = np.stack([documents[:, masks >> f & 1 == 1].sum(axis=1) for f in range(filters)], axis=1)
    by_filter = np.stack([removed[:, own == f].sum(axis=1) for f in range(filters)], axis=1)
    return {"kept": documents.sum(axis=1)[:, None, None] - removed.cumsum(axis=2), "removed": removed,
            "redundant": failing[:, own] - removed, "unique_fails": documents[:, 1 << own],
            "good_lost": good, "toxic_lost": toxic, "shapley": by_filter[:, own]}


def _tables(parts: pa.RecordBatch, filters: str) -> Iterator[pa.RecordBatch]:
    names = ["".join(filters[f] for f in order) for order in orders(len(filters))]
    letters = [f for name in names for f in name]
    for start in range(0, parts.num_rows, _PARTS):
        some = parts.slice(start, _PARTS)
        masks = some.column("masks")
        counts = np.zeros((len(some), 1 << len(filters), 3), dtype=np.int64)
        part = np.repeat(np.arange(len(some)), np.diff(masks.offsets.to_numpy()))
        rows = masks.flatten()
        for i, name in enumerate(("n", "good", "toxic")):
            counts[part, rows.field("failed").to_numpy(), i] = rows.field(name).to_numpy()
        totals = order_totals(counts, len(filters))
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names) * len(some))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(some.column("part").to_numpy(zero_copy_only=False), len(letters)),
                      pa.string()),
             pa.array(np.repeat(names, len(filters)).tolist() * len(some), pa.string()),
             pa.array(steps), pa.array(letters * len(some), pa.string()),
             *[pa.array(totals[t].reshape(-1)) for t in TOTALS]],
            ["part", "filter_order", "step", "filter", *TOTALS])


def audit_filters(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """How many documents each filter removes at each step of every order of the filters.

    ``failed`` has doc_id, part and failed, where bit i stands for the i-th letter of ``filters``;
    ``labels`` has doc_id, quality and toxic. Returns, for each part, order and step: kept, removed,
    redundant (failing the step's filter, but removed before), unique_fails (failing no other filter),
    good_lost and toxic_lost (removed here and labelled so), and shapley (what the filter removes, summed
    over all orders). A document that is labelled several times is good or toxic if one label says so.
    """
    flags = labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    marked = failed.join(flags, "doc_id").select("part", "failed", F.lit(0).alias("n"), "good", "toxic")
    counted = failed.select("part", "failed", F.lit(1).alias("n"), F.lit(0).alias("good"),
                            F.lit(0).alias("toxic"))
    sums = counted.union(marked).groupBy("part", "failed").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    # As many entries for each part as there are sets of filters.
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic"))
                                     .alias("masks"))

    def run(batches):
        for batch in batches:
            yield from _tables(batch, filters)

    return parts.mapInArrow(run, "part string, filter_order string, step int, filter string, "
                            + ", ".join(f"{t} long" for t in TOTALS))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five filters on all documents, for each source."""
    failed = stored(failed_filters(load_table(spark, tables_dir, "documents")), "failed-with-copies")
    return audit_filters(failed, load_table(spark, tables_dir, "labels"))
