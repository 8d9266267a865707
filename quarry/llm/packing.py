"""Packing token sequences into as few training sequences of a fixed size as possible.

Only lengths matter to a packing, and there are at most ``capacity`` different ones. The corpus is
therefore summed up as a count for each length, the packing is planned on those counts, and the plan
is joined back to the pieces by length and rank. The plan's size depends on the capacity alone.

The plan is made by bin completion. The largest piece left opens a sequence, and the search branches
over the undominated fillings of the room beside it, the ones that waste least first. A branch is
left once its waste rules out a better result than the best one known, which at first is a best-fit
packing. A filling is first repeated for as long as its lengths last, and later tried just once. Only
the number of steps limits the search.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import encoder
from quarry.llm.storage import stored
from quarry.sources.tables import load_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.json"

# Steps the search may take after its first complete packing before it settles for the best one.
SEARCH_STEPS = 20_000
# Pieces of one length that are ranked together.
RANKED_TOGETHER = 50_000

Step = tuple[tuple[int, ...], int]
"""The lengths that share a sequence, largest first, and how many sequences are filled so."""


def _reaching_down(sums: int, by: int) -> int:
    """Bits of all numbers that lie at most ``by`` below a bit of ``sums``."""
    done = 0
    while done < by:
        step = min(done + 1, by - done)
        sums |= sums >> step
        done += step
    return sums


def fillings(room: int, counts: dict[int, int], most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated fillings of ``room``, the least waste first, and None after each vain step.

    A filling is dominated if a piece left out could take the place of smaller ones in it, or of none:
    the pieces could then change places without loss. Sets of sums are kept as the bits of a number.
    """
    if counts.get(room):
        yield (room,)
        return
    lengths = sorted(x for x, n in counts.items() if n and x <= room)
    # The sums that the smallest lengths can make, for each number of them.
    reach = [1]
    for x in lengths:
        sums, more, step = reach[-1], min(counts[x], room // x), 1
        while more:
            step = min(step, more)
            sums |= (sums << step * x) & ((2 << room) - 1)
            more -= step
            step *= 2
        reach.append(sums)

    def fill(top: int, rest: int, waste: int, filling: tuple[int, ...], sums: int, spare: int):
        if not rest:
            yield None if spare & ((2 << waste) - 1) else filling
            return
        replaced = _reaching_down(spare, waste)
        for i in range(bisect_right(lengths, rest, 0, top) - 1, -1, -1):
            if not reach[i + 1] >> rest & 1:
                return
            x = lengths[i]
            if (spare >> x + 1) & ((1 << waste) - 1):
                yield None
                continue
            own, several = sums, 0
            for n in range(1, min(counts[x], rest // x) + 1):
                several |= (own & ~1) << x
                own |= own << x
                if several & replaced:
                    break
                if reach[i] >> rest - n * x & 1:
                    yield from fill(i, rest - n * x, waste, filling + (x,) * n, own,
                                    spare & ~(1 << x) if n == counts[x] else spare)
            yield None

    for waste in range(min(room, most_waste) + 1):
        if reach[-1] >> room - waste & 1:
            yield from fill(len(lengths), room - waste, waste, (), 1, sum(1 << x for x in lengths))


def _branches(left: dict[int, int], capacity: int,
              most_waste: int) -> Iterator[tuple[tuple[int, ...], int] | None]:
    """Sequences that the largest piece left can open: each as often as its lengths last, then once."""
    largest = max(x for x, n in left.items() if n)
    others = left | {largest: left[largest] - 1}
    for once in (False, True):
        for filling in fillings(capacity - largest, others, most_waste):
            if filling is None:
                yield None
                continue
            filling = (largest, *filling)
            times = min(left[x] // n for x, n in Counter(filling).items())
            if not once or times > 1:
                yield filling, 1 if once else times


def best_fit(counts: dict[int, int], capacity: int) -> list[Step]:
    """A packing that gives every room the largest piece that fits, again and again."""
    left, lengths, steps = dict(counts), sorted(counts), []
    while lengths:
        filling, room, used = [], capacity, Counter()
        at = len(lengths)
        while at:
            at = min(at, bisect_right(lengths, room))
            while at and left[lengths[at - 1]] <= used[lengths[at - 1]]:
                at -= 1
            if at:
                filling.append(lengths[at - 1])
                used[lengths[at - 1]] += 1
                room -= lengths[at - 1]
        times = min(left[x] // n for x, n in used.items())
        steps.append((tuple(filling), times))
        for x, n in used.items():
            left[x] -= n * times
        lengths = [x for x in lengths if left[x]]
    return steps


def plan_packing(counts: dict[int, int], capacity: int, max_steps: int = SEARCH_STEPS) -> list[Step]:
    """Fill as few sequences of ``capacity`` as the search finds with ``counts`` of each length."""
    total = sum(x * n for x, n in counts.items())
    halves = sum(n for x, n in counts.items() if 2 * x > capacity)
    fewest = max(-(-total // capacity), halves)
    best = best_fit(counts, capacity)
    size = sum(times for _, times in best)
    # Each open place: what is not tried yet, the counts before it, and what is filled so far.
    room = (size - 1) * capacity - total  # more waste than this cannot improve on the best packing
    stack = [(_branches(counts, capacity, room), counts, (), 0, 0)] if counts else []
    steps_taken = 0
    while stack and size > fewest and steps_taken < max_steps:
        steps_taken += 1
        options, left, done, used, waste = stack[-1]
        step = next(options, ()) if -(-(total + waste) // capacity) < size else ()
        if step is None:
            continue
        if not step:
            stack.pop()
            continue
        filling, times = step
        after = dict(left)
        for x in filling:
            after[x] -= times
            if not after[x]:
                del after[x]
        done, used, waste = (done, step), used + times, waste + (capacity - sum(filling)) * times
        room = (size - 1) * capacity - total - waste
        if after and room >= 0:
            stack.append((_branches(after, capacity, room), after, done, used, waste))
        elif not after and used < size:
            best, size = [], used
            while done:
                done, step = done
                best.append(step)
            best.reverse()
    return best


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces of one sequence lie beside each other from offset 0 without gaps. ``pieces`` is read
    several times and should be a stored table. An empty table gives an empty result. All columns
    of the pieces are kept; equal rows are packed as separate pieces.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    slots, rank, sequence = [], Counter(), 0
    for filling, times in plan_packing(counts, capacity):
        at = 0
        for size, copies in sorted(Counter(filling).items(), reverse=True):
            slots.append((size, rank[size], rank[size] + copies * times, sequence, copies, at))
            rank[size] += copies * times
            at += size * copies
        sequence += times
    # As many rows as the plan has parts, which the capacity bounds.
    plan = F.broadcast(spark.createDataFrame(
        slots, "_size long, _from long, _to long, _sequence long, _copies long, _at long"))

    shares = max(1, max(counts.values(), default=0) // RANKED_TOGETHER)
    columns = [F.col(f"`{c}`") for c in pieces.columns]
    keyed = pieces.select(*columns, F.col(length).alias("_length"),
                          F.pmod(F.xxhash64(*columns), F.lit(shares)).alias("_share"))
    before = (keyed.groupBy("_length", "_share").count()
              .withColumn("_before", F.sum("count").over(
                  Window.partitionBy("_length").orderBy("_share")) - F.col("count"))
              .drop("count"))
    within = F.row_number().over(Window.partitionBy("_length", "_share").orderBy(*columns)) - 1
    ranked = (keyed.withColumn("_within", within).join(before, ["_length", "_share"])
              .withColumn("_rank", F.col("_within") + F.col("_before")))
    turn = F.col("_rank") - F.col("_from")
    return (ranked.join(plan, (F.col("_length") == F.col("_size")) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to")))
            .select(*columns,
                    (F.col("_sequence") + F.floor(turn / F.col("_copies"))).alias("sequence_id"),
                    (F.col("_at") + turn % F.col("_copies") * F.col("_length")).alias("offset")))


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece; only the first may be shorter than ``capacity``."""
    first = tokens % capacity or min(tokens, capacity)
    start, size = 0, first
    while start < tokens:
        yield start, size
        start, size = start + size, capacity


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts, end each with the end-of-document id and cut those over ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32, the checksum of the piece's ids as unsigned
    little-endian 32-bit integers. A null text counts as empty.
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches):
        bpe = encoder(vocabulary)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), bpe.encode(texts)):
                data = memoryview(ids + end)
                for i, (start, size) in enumerate(cut(len(data) // 4, capacity)):
                    rows.append((doc_id, i, start, size,
                                 zlib.crc32(data[4 * start:4 * (start + size)])))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                          pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, vocabulary: str,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents with their places in sequences of ``capacity`` tokens."""
    return pack(stored(token_pieces(documents, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens, ready for training.

    The vocabulary is read from the folder in TOKENIZER_DIR.
    """
    return pack_documents(load_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
