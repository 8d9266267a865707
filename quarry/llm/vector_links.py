"""Near-duplicate embeddings by product quantisation.

A coarse quantiser deals the vectors to inverted lists, and what is left of each vector is coded by its
nearest centre in every subspace. A query visits all lists that may hold a neighbour. There, distances
come from a table of its distances to the subspace centres, and a vector passes if its coding error
leaves room for a link. Exact cosines in double precision decide about those that pass.

Equal vectors are compared once. Long lists and their queries are split, so a task's work is bounded.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import components
from quarry.llm.storage import stored
from quarry.sources.tables import load_table

# Vectors that the quantisers are fitted on, at most about so many. All vectors are coded.
TRAINING_VECTORS = 30_000
# Average length of an inverted list, until there are as many lists as the training sample supports.
LIST_LENGTH = 200
MOST_LISTS = 1024
SUBSPACES, CENTRES = 8, 256
# A neighbour lies in a random direction. This many standard deviations of its reach across the border
# between two lists are covered. One of two neighbours lies within half of that of the border between
# them, so each visits the lists within half, and a pair that only one of them finds counts for both.
REACH = 4.0
# Members and queries of a list that meet in one group.
MEMBERS, QUERIES = 2048, 4096


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _centres(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from randomly chosen rows."""
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        own = _nearest(x, centres)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        sizes = np.diff(np.append(first, len(x)))[:, None]
        centres[used] = np.add.reduceat(x[order], first, axis=0) / sizes
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of rows stored as bytes of 32-bit floats."""
    rows = np.frombuffer(b"".join(column.to_pylist()), dtype="<f4").astype(np.float64)
    rows = rows.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _quantisers(vectors: DataFrame, lists: int, dimension: int) -> dict[str, np.ndarray]:
    """Centres of the lists, and of the subspaces of what they leave."""
    def train(batches):
        rows = [_matrix(b.column(0)) for b in batches if b.num_rows]
        if not rows:
            return
        x, rng = np.vstack(rows), np.random.default_rng(5)
        coarse = _centres(x, lists, rng)
        rest = x - coarse[_nearest(x, coarse)]
        out = io.BytesIO()
        np.savez(out, coarse=coarse, **{f"s{i}": _centres(rest[:, own], CENTRES, rng) for i, own in
                                        enumerate(np.array_split(np.arange(dimension), SUBSPACES))
                                        if len(own)})
        yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["model"])

    rows = (vectors.select("vector", "id").repartition(1).sortWithinPartitions("id")
            .select("vector").mapInArrow(train, "model binary").collect())
    return dict(np.load(io.BytesIO(bytes(rows[0][0]))))


def _subspaces(model: dict[str, np.ndarray], dimension: int):
    parts = [p for p in np.array_split(np.arange(dimension), SUBSPACES) if len(p)]
    return [(own, model[f"s{i}"]) for i, own in enumerate(parts)]


def _coded(vectors: DataFrame, model, dimension: int, apart: float) -> DataFrame:
    """Add each vector's list, codes and coding error, and the lists it visits."""
    def run(batches):
        p = model.value
        between = np.sqrt(np.maximum(((p["coarse"] ** 2).sum(axis=1)[:, None] - 2 * p["coarse"]
                                      @ p["coarse"].T + (p["coarse"] ** 2).sum(axis=1)), 1e-12))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(2))
            squares = (p["coarse"] ** 2).sum(axis=1) - 2 * x @ p["coarse"].T
            own = squares.argmin(axis=1)
            rest, codes, coded = x - p["coarse"][own], [], np.zeros_like(x)
            for part, centres in _subspaces(p, dimension):
                codes.append(_nearest(rest[:, part], centres).astype(np.uint8))
                coded[:, part] = centres[codes[-1]]
            error = np.linalg.norm(rest - coded, axis=1)
            # How far each vector lies from the border to every other list.
            border = (squares - squares.min(axis=1, keepdims=True)) / (2 * between[own])
            reach = REACH / 2 * apart / dimension ** 0.5
            visits = [np.flatnonzero(b <= reach).tolist() for b in border]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own, pa.int32()),
                 pa.array([c.tobytes() for c in np.stack(codes, axis=1)], pa.binary()),
                 pa.array(error), pa.array(visits, pa.list_(pa.int32()))],
                ["id", "copies", "vector", "list", "codes", "error", "visits"])

    return vectors.select("id", "copies", "vector").mapInArrow(
        run, "id long, copies long, vector binary, list int, codes binary, error double, "
             "visits array<int>")


def _tied(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as all pairs do, at most one for each id."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def _links(coded: DataFrame, model, dimension: int, cosine: float, apart: float) -> DataFrame:
    """For each id and group: linked vectors (with their copies), and ties to other ids.

    A query's links count for the query. They count for the other vector too, unless that one visits the
    query's list and so finds the pair itself.
    """
    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("tie", pa.int64())])
        if not len(queries) or not len(members):
            return schema.empty_table()
        p = model.value
        x, y = (_matrix(t.column("vector").combine_chunks()) for t in (queries, members))
        centre = p["coarse"][members.column("list")[0].as_py()]
        codes = np.frombuffer(b"".join(members.column("codes").to_pylist()), dtype=np.uint8)
        codes = codes.reshape(len(y), -1)
        room = (apart + members.column("error").to_numpy() + 1e-9) ** 2
        ids, other = queries.column("id").to_numpy(), members.column("id").to_numpy()
        home, found = queries.column("home").to_numpy().astype(np.int64), []
        visits = members.column("visits").combine_chunks()
        visitor = np.repeat(np.arange(len(y)), visits.value_lengths().to_numpy())
        lists = len(p["coarse"])
        back = visitor * lists + visits.flatten().to_numpy()  # ascending: lists are in order
        for start in range(0, len(x), 256):
            rest = x[start:start + 256] - centre
            distance = np.zeros((len(rest), len(y)))
            for k, (part, centres) in enumerate(_subspaces(p, dimension)):
                table = ((rest[:, None, part] - centres[None]) ** 2).sum(axis=2)
                distance += table[:, codes[:, k]]
            q, m = np.nonzero(distance <= room)
            for a in range(0, len(q), 1 << 17):
                i, j = q[a:a + (1 << 17)] + start, m[a:a + (1 << 17)]
                good = (np.einsum("ij,ij->i", x[i], y[j]) >= cosine) & (ids[i] != other[j])
                found.append((i[good], j[good]))
        i, j = (np.concatenate(f) for f in zip(*found)) if found else (np.zeros(0, int),) * 2
        visit = j * lists + home[i]
        alone = back[np.minimum(np.searchsorted(back, visit), len(back) - 1)] != visit
        ties = _tied(ids[i], other[j])
        parts = [pa.table([pa.array(ties[0], pa.int64()), pa.nulls(len(ties[0]), pa.int64()),
                           pa.array(ties[1], pa.int64())], schema=schema)]
        for own, at, copies in ((ids, i, members.column("copies").to_numpy()[j]),
                                (other, j[alone], queries.column("copies").to_numpy()[i[alone]])):
            count = np.bincount(at, copies, len(own)).astype(np.int64)
            some = np.flatnonzero(count)
            parts.append(pa.table([pa.array(own[some]), pa.array(count[some]),
                                   pa.nulls(len(some), pa.int64())], schema=schema))
        return pa.concat_tables(parts)

    # New names for the queries' columns, since both sides come from one table.
    visits = coded.select(F.col("id").alias("id"), F.col("vector").alias("vector"),
                          F.col("copies").alias("copies"), F.col("list").alias("home"),
                          F.explode("visits").alias("list"))
    sizes = (coded.groupBy("list").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("m"))
             .join(visits.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("q")),
                   "list"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    members = (coded.join(sizes, "list").withColumn("m", own("m"))
               .withColumn("q", every("q")))
    queries = visits.join(sizes, "list").withColumn("q", own("q")).withColumn("m", every("m"))
    keys = ["list", "m", "q"]
    return queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(
        run, "id long, links long, tie long")


def link_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` (over 0).

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that
    links lead to, its own included) and kept (whether that is its own). Vectors that are null or zero,
    hold a null or non-finite number, differ in length from most others or have no vec_id are linked with
    nothing. Rows that repeat a vec_id count as vectors of their own.
    """
    parts = F.col("embedding")
    sound = (F.col("vec_id").isNotNull() & parts.isNotNull() & F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v)
                                          & (F.abs(v) < float("inf")))
             & F.exists(parts, lambda v: v != 0))
    rows = embeddings.select("vec_id", parts.cast("array<float>").alias("embedding"),
                             F.coalesce(sound, F.lit(False)).alias("sound"))
    common = (rows.where("sound").groupBy(F.size("embedding").alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    dimension = common["n"] if common else 0
    usable = F.col("sound") & (F.size("embedding") == dimension)
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept"))
    if common is None:
        return alone

    def pack(batches):
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f4") + 0.0
            data = [r.tobytes() for r in flat.reshape(-1, dimension)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())],
                                             ["vec_id", "vector"])

    packed = stored(rows.where(usable).select("vec_id", "embedding")
                    .mapInArrow(pack, "vec_id long, vector binary"), "vectors")
    distinct = stored(packed.groupBy("vector").agg(F.min("vec_id").alias("id"),
                                                   F.count("*").alias("copies")), "distinct-vectors")
    count = distinct.count()
    share = min(1.0, TRAINING_VECTORS / count)
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= share * 1_000_003)
    lists = max(1, min(MOST_LISTS, count // LIST_LENGTH))
    model = embeddings.sparkSession.sparkContext.broadcast(_quantisers(
        sample if sample.take(1) else distinct.limit(1), lists, dimension))
    apart = (2 - 2 * cosine) ** 0.5
    coded = stored(_coded(distinct, model, dimension, apart), "coded-vectors")
    found = stored(_links(coded, model, dimension, cosine, apart), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("tie is not null").select("id", "tie"))
    known = (distinct.join(counts, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    linked = packed.join(known, "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.union(alone)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more and keep one of each group."""
    return link_vectors(load_table(spark, tables_dir, "embeddings"))
