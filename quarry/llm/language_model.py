"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a word mixes how often it follows the word before it with how often it occurs at all.
How much the first estimate is trusted depends on how frequent the word before is: each bucket of
context frequencies has a weight of its own. The weights are learned by expectation-maximisation on
deleted counts: every training document is scored with its own words taken out of all counts.

The corpus is worked on in blocks of texts. A block sends its distinct words and word pairs to parts
that each add up a range of them, and gets their totals back, so counts are summed before they travel
and no table of the whole vocabulary is held anywhere.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import mix, ngram_codes, word_codes
from quarry.sources.tables import load_table

# Bytes of text in one block, on average. A block and a part are each held in a task's memory.
BLOCK_BYTES = 8 << 20
ADDED = 0.1
_END = np.uint64(0x5DEECE66D1234567)
_LOW = np.uint64((1 << 48) - 1)

# Buckets of context frequency: powers of two. How much likelier the context makes a word is kept as a
# logarithm in steps of 1/32, so that texts can be scored after the weights are known.
_BUCKETS, _STEPS, _STEP, _LEAST = 24, 1280, 1 / 32, -14.0


class _Block:
    """Tokens of a block's texts: codes of words and of pairs, and which text each belongs to."""

    def __init__(self, texts: list[bytes]):
        words, counts = word_codes(texts)
        self.length = counts + 1
        ends = np.cumsum(self.length) - 1
        self.word = np.full(int(self.length.sum()), _END)
        inner = np.ones(len(self.word), dtype=bool)
        inner[ends] = False
        self.word[inner] = words
        self.text = np.repeat(np.arange(len(texts)), self.length)
        # The first word of a text follows the end of another one.
        self.pair = ngram_codes(np.concatenate([[_END], self.word]), 2)


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    return ((codes >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)).astype(np.int64)


def _pack(codes: np.ndarray) -> bytes:
    """The lower six bytes of each code; the part it is sent to tells the rest apart."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _trained(doc_ids: pa.Array) -> np.ndarray:
    """Nine of ten documents are learned from, by the checksum of their id."""
    return np.array([zlib.crc32(str(i).encode()) % 10 != 0 for i in doc_ids.to_pylist()], dtype=bool)


def _texts(table: pa.Table) -> list[bytes]:
    return [t or b"" for t in table.column("text").to_pylist()]


def _requests(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's distinct words (kind 1) and pairs (kind 2) with their training counts."""
    def run(table: pa.Table) -> pa.Table:
        block = _Block(_texts(table))
        learn = _trained(table.column("doc_id"))[block.text]
        rows = []
        for kind, codes in ((1, block.word), (2, block.pair)):
            distinct, at = np.unique(codes, return_inverse=True)
            counts = np.bincount(at, learn, len(distinct)).astype("<u4")
            cuts = np.searchsorted(_part(distinct, parts), np.arange(parts + 1))
            for part in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(cuts[part], cuts[part + 1])
                rows.append((part, table.column("block")[0].as_py(), kind, _pack(distinct[own]),
                             counts[own].tobytes()))
        types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=["part", "block", "kind", "codes", "counts"])

    return blocks.groupBy("block").applyInArrow(
        run, "part int, block int, kind int, codes binary, counts binary")


def _totals(requests: DataFrame) -> DataFrame:
    """The totals of every request, in its order. Block -1 holds a part's tokens and vocabulary."""
    def run(table: pa.Table) -> pa.Table:
        out = []
        part = table.column("part")[0].as_py()
        kinds, blocks = (table.column(c).to_numpy() for c in ("kind", "block"))
        for kind in (1, 2):
            rows = np.flatnonzero(kinds == kind)
            if not len(rows):
                continue
            codes = [_unpack(table.column("codes")[int(i)].as_py()) for i in rows]
            counts = np.concatenate([np.frombuffer(table.column("counts")[int(i)].as_py(), "<u4")
                                     for i in rows])
            distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
            total = np.bincount(at, counts, len(distinct)).astype("<i8")
            start = 0
            for i, own in zip(rows, codes):
                out.append((part, int(blocks[i]), kind, total[at[start:start + len(own)]].tobytes()))
                start += len(own)
            if kind == 1:
                sums = np.array([total.sum(), np.count_nonzero(total)], dtype="<i8")
                out.append((part, -1, kind, sums.tobytes()))
        types = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)],
                        names=["part", "block", "kind", "totals"])

    return requests.groupBy("part").applyInArrow(
        run, "part int, block int, kind int, totals binary")


def _own(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each token's code occurs in its own text."""
    _, at, counts = np.unique(mix(codes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                              return_inverse=True, return_counts=True)
    return counts[at]


def _cells(pair: np.ndarray, context: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Bucket of the context and step of the ratio; step 0 stands for pairs never seen."""
    bucket = np.log2(np.maximum(context, 1)).astype(np.int64).clip(0, _BUCKETS - 1)
    with np.errstate(divide="ignore"):
        ratio = np.log(pair / np.maximum(context, 1) / base)
    step = np.where(pair > 0, np.clip((ratio - _LEAST) / _STEP, 1, _STEPS - 1).round(), 0)
    return np.where(context > 0, bucket * _STEPS + step, _BUCKETS * _STEPS).astype(np.int64)


def _ratios() -> np.ndarray:
    steps = np.exp(_LEAST + _STEP * np.arange(_STEPS))
    steps[0] = 0
    return steps


def learn_weights(cells: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The weight of the pair estimate in each bucket, from the counts of all deleted tokens."""
    counts = cells[:-1].reshape(_BUCKETS, _STEPS).astype(np.float64)
    weights, ratios = np.full((_BUCKETS, 1), 0.5), _ratios()
    for _ in range(rounds):
        due = weights * ratios / (weights * ratios + 1 - weights)
        weights = (((counts * due).sum(axis=1) + 0.5) / (counts.sum(axis=1) + 1))[:, None]
    return weights.clip(1e-6, 1 - 1e-6)


def _looked_up(blocks: DataFrame, totals: DataFrame, parts: int, tokens: int,
               vocabulary: int) -> DataFrame:
    """For each document its base score and cells; for each block the cells of deleted tokens."""
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(_texts(texts))
        answers = {(p, k): t for p, k, t in zip(*(found.column(c).to_pylist()
                                                  for c in ("part", "kind", "totals")))}
        count = {}
        for kind, codes in ((1, block.word), (2, block.pair)):
            distinct, at = np.unique(codes, return_inverse=True)
            got = [answers[p, kind] for p in np.unique(_part(distinct, parts)).tolist()]
            count[kind] = np.frombuffer(b"".join(got), dtype="<i8")[at]
        word, pair = count[1], count[2]
        ends = np.cumsum(block.length)
        all_ends = int(word[ends[0] - 1])
        context = np.concatenate([[all_ends], word[:-1]])
        spread = tokens + ADDED * (vocabulary + 1)
        base = (word + ADDED) / spread
        cells = _cells(pair, context, base)

        learn = _trained(texts.column("doc_id"))
        own = _own(block.word, block.text)
        own_context = np.concatenate([[1], own[:-1]])
        own_context[ends[:-1]] = 1  # a text begins once
        left = (word - own + ADDED) / (spread - block.length[block.text])
        deleted = _cells(np.maximum(pair - _own(block.pair, block.text), 0),
                         np.maximum(context - own_context, 0), np.maximum(left, 1e-300))
        histogram = np.bincount(deleted[learn[block.text]], minlength=_BUCKETS * _STEPS + 1)

        first = ends - block.length
        packed = [zlib.compress(np.diff(np.sort(cells[a:b]), prepend=0).astype("<u2").tobytes(), 1)
                  for a, b in zip(first.tolist(), ends.tolist())]
        rows = [texts.column("doc_id").to_pylist(), (~learn).tolist(), block.length.tolist(),
                np.add.reduceat(word > 0, first, dtype=np.int64).tolist(),
                np.add.reduceat(np.log10(base), first).tolist(), packed]
        last = [None, None, None, None, None, zlib.compress(histogram.astype("<i8").tobytes())]
        types = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.binary())
        return pa.table([pa.array([*c, x], t) for c, x, t in zip(rows, last, types)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "cells"])

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
             "cells binary")


def _summed(histograms: DataFrame) -> np.ndarray:
    """The sum of all blocks' cells, each of the same size."""
    def add(batches):
        total = np.zeros(_BUCKETS * _STEPS + 1, dtype=np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += np.frombuffer(zlib.decompress(data), dtype="<i8")
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.tobytes())], pa.binary())],
                                         ["cells"])

    some = histograms.select("cells").mapInArrow(add, "cells binary").coalesce(1)
    total = some.mapInArrow(add, "cells binary").collect()
    return sum((np.frombuffer(zlib.decompress(r[0]), dtype="<i8") for r in total),
               np.zeros(_BUCKETS * _STEPS + 1, dtype=np.int64))


def score_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Train on nine tenths of the documents and score all of them.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed word frequencies alone) and score (by the
    whole model). A null text counts as empty: it has only an end. An empty table gives no rows. Every
    row is scored and counted by itself, also if it repeats another or has no doc_id.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    count = int(min(1 << 16, 1 + size // block_bytes))
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int"))
    totals = stored(_totals(_requests(blocks, count)), "ngram-totals")
    sums = [np.frombuffer(r[0], dtype="<i8") for r in
            totals.where("block = -1").select("totals").collect()]  # two numbers for each part
    tokens, vocabulary = (int(x) for x in np.sum([np.zeros(2, dtype=np.int64), *sums], axis=0))

    found = stored(_looked_up(blocks, totals.where("block >= 0"), count, tokens, vocabulary),
                   "text-cells")
    weights = learn_weights(_summed(found.where("n_tokens is null")))
    gains = np.append(np.log10(weights * _ratios() + 1 - weights).ravel(), 0.0)
    gain = documents.sparkSession.sparkContext.broadcast(gains)

    def score(batches):
        for batch in batches:
            more = [gain.value[np.cumsum(np.frombuffer(zlib.decompress(c), "<u2"), dtype=np.int64)]
                    .sum() for c in batch.column(5).to_pylist()]
            base = batch.column(4)
            scores = pa.array(base.to_numpy() + np.array(more, dtype=np.float64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([tokens] * len(base), pa.int64()), base, scores],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return found.where("n_tokens is not null").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the corpus it belongs to."""
    return score_texts(load_table(spark, tables_dir, "documents"))
