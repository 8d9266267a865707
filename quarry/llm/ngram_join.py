"""Near-duplicate texts by an exact Jaccard join over their word n-grams.

A text's n-grams are put in one order for the whole corpus, rare ones first. Two sets that are
similar enough must share an n-gram within a short prefix of that order, so only prefixes are
joined. Pairs that meet there are filtered by their lengths, by the places of the shared n-gram and
by two bounds on how far the sets differ, a short one and one as fine as the sets are large. The rest
are verified on the whole texts.

Groups of copies stay cheap without losing a link between texts. Equal sets form one class. In a list
of classes that share an n-gram, only a spanning forest of the likely pairs is verified first. After
that, only pairs whose ends are still apart can join anything, and all of those are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.graph import components
from quarry.llm.storage import sent_if_small, stored
from quarry.llm.words import in_batches, mix, ngram_codes, word_codes
from quarry.sources.tables import load_table

# Frequencies are kept for groups of n-grams that share these many low bits of their codes. The
# order need not be exact: any order gives the same links.
FREQUENCY_BITS = 18
_SLICES = 64
# Bits of the set signature that bounds the difference of two sets from below.
_SIGNATURE_WORDS = 8
# Sets of at least this size fill those bits. Their signature has the same length but counts the n-grams in
# 64 fixed ranges of codes, as a suffix filter does on either side of its pivots.
LONG_SET = 1000
# Members of an n-gram's list that one task compares with each other.
LIST_BLOCK = 4096


def ngram_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram codes, sorted; a shorter text is one sequence of its own."""
    codes, counts = word_codes(texts)
    grams = ngram_codes(codes, n)
    at = 0
    for count in counts.tolist():
        if count >= n:
            yield np.unique(grams[at:at + count - n + 1])
        elif count:
            short = codes[at:at + count]
            yield ngram_codes(np.append(short, np.uint64(count)), count + 1)
        else:
            yield short_of_words
        at += count


short_of_words = np.zeros(0, dtype=np.uint64)


def _sets(batch: pa.RecordBatch, column: int, n: int) -> Iterator[np.ndarray]:
    texts = [t or b"" for t in batch.column(column).to_pylist()]
    for part in in_batches(texts):
        yield from ngram_sets(texts[part], n)


def _frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """How many texts hold an n-gram of each group."""
    size = 1 << FREQUENCY_BITS

    def rows(totals: dict[int, np.ndarray]):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()),
             pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "counts"])

    def count(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for grams in _sets(batch, 0, n):
                np.add.at(total, (grams & np.uint64(size - 1)).astype(np.int64), 1)
        yield from rows(dict(enumerate(total.reshape(_SLICES, -1))))

    def add(batches):
        totals = {}
        for batch in batches:
            for part, data in zip(*(c.to_pylist() for c in batch.columns)):
                totals[part] = totals.get(part, 0) + np.frombuffer(data, dtype=np.int64)
        yield from rows(totals)

    schema = "part int, counts binary"
    summed = (documents.select(F.col("text").cast("binary")).mapInArrow(count, schema)
              .repartition("part").mapInArrow(add, schema))
    parts = {r["part"]: r["counts"] for r in summed.collect()}  # a table of fixed size
    return np.frombuffer(b"".join(parts[i] for i in range(_SLICES)), dtype=np.int64) \
        if parts else np.zeros(size, dtype=np.int64)


def _profiles(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """For each text: the size of its set, a key of the set, its prefix and its signature."""
    frequency = documents.sparkSession.sparkContext.broadcast(
        _frequencies(documents, n).astype(np.uint32))

    def run(batches):
        low = np.uint64((1 << FREQUENCY_BITS) - 1)
        for batch in batches:
            sizes, keys, prefixes, signatures = [], [], [], []
            for grams in _sets(batch, 1, n):
                size = len(grams)
                keep = size - -(-percent * size // 100) + 1 if size else 0
                rank = frequency.value[(grams & low).astype(np.int64)].astype(np.uint64)
                # Ties of frequency fall by code; the upper bits alone decide nearly all of them.
                order = (rank << np.uint64(32)) | (mix(grams) >> np.uint64(32))
                first = np.argpartition(order, keep - 1)[:keep] if 0 < keep < size else \
                    np.arange(size)
                first = first[np.lexsort((grams[first], order[first]))]
                spread = mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                bits = np.bincount((spread >> np.uint64(55)).astype(np.int64),
                                   minlength=64 * _SIGNATURE_WORDS) & 1
                sizes.append(size)
                keys.append(spread.sum(dtype=np.uint64).tobytes()
                            + mix(spread).sum(dtype=np.uint64).tobytes() + size.to_bytes(8, "big"))
                prefixes.append(grams[first].view(np.int64))
                ranges = np.bincount((spread >> np.uint64(58)).astype(np.int64), minlength=64)
                signatures.append((ranges if size >= LONG_SET else np.packbits(bits.astype(np.uint8)))
                                  .astype(np.uint8).tobytes())
            offsets = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.LargeListArray.from_arrays(offsets, np.concatenate([short_of_words.view(
                     np.int64), *prefixes])).cast(pa.list_(pa.int64())),
                 pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "prefix", "signature"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, prefix array<long>, signature binary")


class _Members:
    """Rows of whole lists, side by side: list number, id, set size, place, signature, component."""

    def __init__(self, table: pa.Table, percent: int):
        column = lambda name: table.column(name).to_numpy()
        self.id, self.size, self.place = column("id"), column("size"), column("place")
        self.component, self.percent = column("component"), percent
        self.signature = np.frombuffer(b"".join(table.column("signature").to_pylist()),
                                       dtype=np.uint64).reshape(-1, _SIGNATURE_WORDS)
        keys = np.stack([column("gram"), column("low"), column("high")])
        new = np.any(keys[:, 1:] != keys[:, :-1], axis=0)
        self.edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(self.id)]])

    def likely(self, a, b) -> np.ndarray:
        """Whether rows ``a`` and ``b`` may be similar enough: no pair that is gets refused."""
        x, y, i, j = self.size[a], self.size[b], self.place[a], self.place[b]
        apart = (100 - self.percent) * (x + y) // (100 + self.percent)
        shared = np.minimum(i, j) + 1 + np.minimum(x - i, y - j) - 1
        good = ((100 * np.minimum(x, y) >= self.percent * np.maximum(x, y))
                & (x + y - 2 * shared <= apart))
        differ = np.bitwise_count(self.signature[a] ^ self.signature[b]).sum(axis=-1, dtype=np.int64)
        good &= (differ <= apart) | (np.maximum(x, y) >= LONG_SET)
        far = np.flatnonzero(good & (np.minimum(x, y) >= LONG_SET))
        if len(far):
            counts = self.signature.view(np.uint8)
            more = counts[np.broadcast_to(a, good.shape)[far]] - counts[b[far]]  # modulo 256
            good[far] = np.minimum(more, -more).sum(axis=1, dtype=np.int64) <= apart[far]
        return good

    def pairs(self, forest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Likely pairs of each list, or a spanning forest of them."""
        starts, lengths = self.edges[:-1], np.diff(self.edges)
        two = starts[lengths == 2]
        if len(two):
            two = two[self.likely(two, two + 1) & (forest | (self.component[two]
                                                             != self.component[two + 1]))]
            yield two, two + 1
        for start, length in zip(starts[lengths > 2].tolist(), lengths[lengths > 2].tolist()):
            rest = np.arange(start, start + length)
            waiting = []
            while len(rest) > (0 if waiting else 1):
                if waiting and forest:
                    row = waiting.pop()
                else:
                    row, rest = rest[0], rest[1:]
                good = self.likely(row, rest)
                if not forest:
                    good &= self.component[rest] != self.component[row]
                found = rest[good]
                if len(found):
                    yield np.full(len(found), row), found
                if forest:
                    waiting.extend(found.tolist())
                    rest = rest[~good]


def _candidates(lists: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Pairs to verify, each once. ``lists`` holds the members of every shared n-gram."""
    def run(batches):
        held = None
        for batch in (*batches, None):
            if batch is not None:
                part = pa.Table.from_batches([batch])
                held = pa.concat_tables([held, part]) if held else part
                keys = [held.column(k).to_numpy() for k in ("gram", "low", "high")]
                same = np.logical_and.reduce([k == k[-1] for k in keys]) if len(held) else []
                whole = int(np.argmax(same)) if len(held) else 0  # the last list may go on
                ready, held = held.slice(0, whole), held.slice(whole)
            else:
                ready, held = held, None
            if ready is None or not len(ready):
                continue
            rows = _Members(ready, percent)
            for a, b in rows.pairs(forest):
                a, b = rows.id[a], rows.id[b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return (lists.repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high", "id")
            .mapInArrow(run, "a long, b long").distinct())


def parities(grams: np.ndarray) -> np.ndarray:
    """For each cell of codes, whether the set holds an odd number of them; at least two cells a code.

    The number of cells is a power of two, so that the parities of a larger set can be folded.
    """
    cells = max(64, 1 << (2 * len(grams) - 1).bit_length()) if len(grams) else 64
    held = np.bincount((mix(grams) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(held.astype(np.uint8))


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """A number of codes that only one of two sets holds, by their parities; there may be more."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _with_both(rows: DataFrame, pairs: DataFrame, column: str) -> DataFrame:
    """Each pair with the ``column`` of its two ids. Only rows in a pair are shuffled, once for each."""
    sides = sent_if_small(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id")))
    side = lambda name: F.first(F.when(F.col("id") == F.col(name), F.col(column)), ignorenulls=True)
    return (rows.join(sides, "id").groupBy("a", "b")
            .agg(side("a").alias(f"{column}_a"), side("b").alias(f"{column}_b")))


def _close(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets may be similar enough by their parities: no pair that is gets dropped.

    Parities take a small part of the room of a text, and few pairs that are too different pass.
    """
    def sketch(batches):
        for batch in batches:
            sets = list(_sets(batch, 1, n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s).to_bytes(8, "little") + parities(s).tobytes()
                                            for s in sets], pa.binary())], ["id", "sketch"])

    def compare(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                most = (100 - percent) * sum(int.from_bytes(s[:8], "little") for s in (x, y))
                good.append(least_difference(*(np.frombuffer(s, np.uint8, offset=8) for s in (x, y)))
                            <= most // (100 + percent))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    paired = sent_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sketches = texts.join(paired, "id", "left_semi").mapInArrow(sketch, "id long, sketch binary")
    return stored(_with_both(sketches, pairs, "sketch").mapInArrow(compare, "a long, b long"),
                  "ngram-close")


def _verified(pairs: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, counted on the whole texts. ``pairs`` is a stored table."""
    texts = documents.select(F.col("doc_id").cast("long").alias("id"),
                             F.col("text").cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            good = [100 * (both := len(np.intersect1d(x, y, assume_unique=True)))
                    >= percent * (len(x) + len(y) - both)
                    for x, y in zip(_sets(batch, 2, n), _sets(batch, 3, n))]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    checked = _with_both(texts, _close(pairs, texts, n, percent), "text")
    return stored(checked.mapInArrow(run, "a long, b long"), "ngram-links")


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their n-grams.

    Returns one row for each row of ``documents``: doc_id, n_shingles (the size of its set) and
    component_id, the smallest doc_id that links lead to, its own included. A document of fewer than
    ``n`` words has its whole sequence as its only n-gram. One without words, or with a null text,
    has none and is linked with nothing. Nor are rows without a doc_id, unless their set equals that of
    a document that has one. Only doc_id and text are read.
    """
    profiles = stored(_profiles(documents, n, percent), "ngram-profiles")
    classes = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"),
                    F.first("prefix").alias("prefix"), F.first("signature").alias("signature")))
    classes = stored(classes, "ngram-classes")

    shared = (classes.select("id", "size", F.posexplode("prefix").alias("place", "gram"))
              .withColumn("members", F.count("*").over(Window.partitionBy("gram")))
              .where("members > 1"))
    blocks = F.ceil(F.col("members") / F.lit(LIST_BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    lists = (shared.withColumn("own", own).withColumn("other", other)
             .select("id", "size", F.col("place").cast("long").alias("place"), "gram",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .join(classes.select("id", "signature"), "id"))
    lists = stored(lists, "ngram-lists")

    likely = stored(_candidates(lists.withColumn("component", F.col("id")), percent, True),
                    "ngram-pairs")
    links = _verified(likely, documents, n, percent)
    joined = components(links)

    component = F.coalesce("component_id", "id")
    apart = Window.partitionBy("gram", "low", "high")
    open_lists = (lists.join(joined, "id", "left").withColumn("component", component)
                  .drop("component_id")
                  .withColumn("least", F.min("component").over(apart))
                  .withColumn("most", F.max("component").over(apart))
                  .where("least < most").drop("least", "most"))
    rest = stored(_candidates(open_lists, percent, False).join(likely, ["a", "b"], "left_anti"),
                  "ngram-pairs")
    links = links.union(_verified(rest, documents, n, percent))
    groups = (classes.select("set_key", "id").join(components(links), "id", "left")
              .select("set_key", component.alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word sequences."""
    return similar_groups(load_table(spark, tables_dir, "documents"), n=3, percent=90)
