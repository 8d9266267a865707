"""A quality classifier on random-indexing word vectors.

Every word has a sparse random index vector that follows from its code. A word's vector sums up the
index vectors of itself and of the words around it, so words of like surroundings lie close together.
A document is the mean of its words' vectors, with a few counts beside it. A network with one hidden
layer turns that into a score, and a temperature fitted on rows set aside makes the score a
probability. Each word enters twice, as itself and as its shape (its outer characters and length),
since junk often shows in marks attached to words never seen before.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import in_batches, mix, word_codes
from quarry.sources.tables import load_table

# About this many labelled documents train a classifier, whatever the number of labels.
TRAINING_DOCUMENTS = 12_000
SLOTS = 1 << 15
DIMENSIONS = 48
HIDDEN = 32
EPOCHS = 150
# Words on either side that shape a word's vector.
REACH = 2
_TEXT_BYTES = 1 << 19
_SLICES = 64


def _index_vectors() -> np.ndarray:
    """Six random places of each slot's vector hold 1 or -1."""
    rows = np.arange(SLOTS)
    vectors = np.zeros((SLOTS, DIMENSIONS), dtype=np.float32)
    for k in range(6):
        code = mix(rows.astype(np.uint64) * np.uint64(8) + np.uint64(k))
        vectors[rows, (code >> np.uint64(1)).astype(np.int64) % DIMENSIONS] += \
            np.where(code & np.uint64(1), 1, -1)
    return vectors


def _slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and of their shapes (one row each), the words' codes, words per text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b"    ", dtype=np.uint8)
    codes, counts = word_codes(texts)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    kind = np.zeros(256, dtype=np.uint64)
    kind[65:91], kind[97:123], kind[48:58], kind[128:] = 1, 2, 3, 4
    symbols = np.r_[33:48, 58:65, 91:97, 123:127]
    kind[symbols] = symbols
    length = np.minimum(ends - starts + 1, 31).astype(np.uint64) // np.uint64(6)
    shape = kind[data[starts]]
    for at in (np.minimum(starts + 1, ends), np.maximum(ends - 1, starts), ends):
        shape = shape * np.uint64(131) + kind[data[at]]
    slots = np.stack([codes, mix(shape * np.uint64(8) + length + np.uint64(1))]) \
        & np.uint64(SLOTS - 1)
    return slots.astype(np.int64), codes, counts


def _read(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and of their shapes, words per text, counts per text."""
    slots, codes, counts = _slots(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    again = np.zeros(len(codes), dtype=bool)
    for back in (1, 2, 3):
        again[back:] |= (codes[back:] == codes[:-back]) & (text[back:] == text[:-back])
    order = np.lexsort((codes, text))
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])
    per = np.maximum(counts, 1)
    extra = np.stack([np.log1p(counts),
                      np.bincount(text, again, len(texts)) / per,
                      np.bincount(text[order], new, len(texts)) / per ** 0.85], axis=1)
    return slots, counts, extra


def _pooled(vectors: np.ndarray, slots: np.ndarray, counts: np.ndarray,
            extra: np.ndarray) -> np.ndarray:
    """One row of inputs for each text; without words, zeros."""
    out = np.zeros((len(counts), 2 * DIMENSIONS), dtype=np.float64)
    some = np.flatnonzero(counts)
    if len(some):
        at = np.cumsum(np.concatenate([[0], counts[some][:-1]]))
        for k in (0, 1):
            sums = np.add.reduceat(vectors[slots[k]], at, axis=0, dtype=np.float64)
            out[some, k * DIMENSIONS:(k + 1) * DIMENSIONS] = sums / counts[some, None]
    return np.hstack([out, extra])


def _add_contexts(total: np.ndarray, index: np.ndarray, slots: np.ndarray) -> None:
    """Add to each slot the index vectors of its words and, by half, of the words around them."""
    words = index[slots[0]]
    around = np.zeros_like(words)
    for away in range(1, REACH + 1):
        around[away:] += words[:-away]
        around[:-away] += words[away:]
    for own in slots:
        vectors = index[own] + around / 2
        order = np.argsort(own, kind="stable")
        first = np.flatnonzero(np.diff(own[order], prepend=-1))
        if len(first):
            total[own[order][first]] += np.add.reduceat(vectors[order], first, axis=0)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A unit vector for each slot, learned from all words of all documents.

    Every task sends one table of fixed size, cut into slices that are added up side by side.
    """
    def rows(sums: dict[int, np.ndarray]):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()),
             pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())],
            ["part", "sums"])

    def count(batches):
        total, index = np.zeros((SLOTS, DIMENSIONS)), _index_vectors()
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).to_pylist()]
            for part in in_batches(texts, _TEXT_BYTES):
                _add_contexts(total, index, _slots(texts[part])[0])
        yield rows(dict(enumerate(np.split(total, _SLICES))))

    def add(batches):
        sums = {}
        for batch in batches:
            for part, data in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(data, dtype=np.float32).astype(float)
        yield rows(sums)

    schema = "part int, sums binary"
    found = (documents.select(F.col("text").cast("binary")).mapInArrow(count, schema)
             .repartition("part").mapInArrow(add, schema).collect())  # a table of fixed size
    total, index = np.zeros((SLOTS, DIMENSIONS), dtype=np.float32), _index_vectors()
    for part, data in found:
        total.reshape(_SLICES, -1)[part] = np.frombuffer(bytes(data), dtype=np.float32)
    seen = np.linalg.norm(total, axis=1, keepdims=True)
    return np.where(seen > 0, total / np.maximum(seen, 1e-9), index / 6 ** 0.5).astype(np.float32)


def train_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the two layers on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(seed)
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    x, y = (inputs - mean) / spread, labels.astype(np.float64)
    aside = rng.random(len(y)) < 0.2
    fit = np.flatnonzero(~aside) if (~aside).any() else np.arange(len(y))
    p = {"w1": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN),
         "w2": rng.normal(0, HIDDEN ** -0.5, HIDDEN), "b2": np.zeros(1)}
    m, v, t = {k: 0 * a for k, a in p.items()}, {k: 0 * a for k, a in p.items()}, 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 256)):
            hidden = np.tanh(x[rows] @ p["w1"] + p["b1"])
            error = (_sigmoid(hidden @ p["w2"] + p["b2"]) - y[rows]) / len(rows)
            back = np.outer(error, p["w2"]) * (1 - hidden ** 2)
            slope = {"w1": x[rows].T @ back + 1e-4 * p["w1"], "b1": back.sum(axis=0),
                     "w2": hidden.T @ error + 1e-4 * p["w2"], "b2": error.sum(keepdims=True)}
            t += 1
            for k, g in slope.items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                p[k] -= 0.003 * (m[k] / (1 - 0.9 ** t)) / ((v[k] / (1 - 0.999 ** t)) ** 0.5 + 1e-8)
    p |= {"mean": mean, "spread": spread, "temperature": np.ones(1)}
    if aside.any():
        logits, truth = _logits(p, inputs[aside]), 2 * y[aside] - 1
        tried = np.geomspace(0.5, 8, 60)
        p["temperature"] = tried[[np.argmin([np.logaddexp(0, -truth * logits / a).mean()
                                             for a in tried])]]
    return p


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logits(p: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    x = (inputs - p["mean"]) / p["spread"]
    return (np.tanh(x @ p["w1"] + p["b1"]) @ p["w2"] + p["b2"]) / p["temperature"]


def fit_quality_model(documents: DataFrame, labels: DataFrame,
                      most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Learn word vectors from all documents, and the network from about ``most`` labelled ones.

    ``labels`` has doc_id and quality, 0 or 1. The rows are chosen by a hash of their id. They are pooled
    where they are, and one task gets a few numbers for each. Without labels, every document scores one
    half.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    vectors = word_vectors(documents)
    sent = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            inputs = [row.tobytes() for part in in_batches(texts, _TEXT_BYTES)
                      for row in _pooled(sent.value, *_read(texts[part]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(inputs, pa.binary())], ["doc_id", "good", "inputs"])

    def train(batches):
        inputs, truth = [], []
        for batch in batches:
            inputs += batch.column(0).to_pylist()
            truth += batch.column(1).to_pylist()
        if truth:
            table = np.frombuffer(b"".join(inputs)).reshape(len(truth), -1)
            out = io.BytesIO()
            np.savez(out, **train_network(table, np.asarray(truth)))
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["model"])

    # The chosen ids are as few as ``most`` allows.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("good").cast("int"), F.col("text").cast("binary"))
            .mapInArrow(pool, "doc_id long, good int, inputs binary")
            .repartition(1).sortWithinPartitions("doc_id", "inputs").select("inputs", "good")
            .mapInArrow(train, "model binary").collect())
    sent.destroy()
    return {"vectors": vectors, **np.load(io.BytesIO(bytes(rows[0][0])))} if rows else {}


def quality_scores(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """The documents' columns and ``score``, the probability of good quality.

    Only the text is read; a null or empty one is scored as a text without words. A column named
    ``score`` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("score")
    names = [*kept.columns, "score"]

    def run(batches):
        p = sent.value
        for batch in batches:
            texts = [t or b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
            scores = [_sigmoid(_logits(p, _pooled(p["vectors"], *_read(texts[part])))) if p
                      else np.full(len(texts[part]), 0.5) for part in in_batches(texts, _TEXT_BYTES)]
            scores = pa.array(np.concatenate([np.zeros(0), *scores]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names)

    schema = kept.withColumn("score", F.lit(0.0)).schema
    return documents.select(*[F.col(f"`{c}`") for c in kept.columns],
                            F.col("text").cast("binary").alias("_bytes")).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in three, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document, trained on the labels of two thirds of them."""
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, tables_dir, "labels").where(~held_out())
    scored = quality_scores(documents, fit_quality_model(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
