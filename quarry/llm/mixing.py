"""Mixing sources to target weights by pivotal dependent rounding.

Each source should give the mix a certain number of words, so each of its documents should be copied
``target / size`` times. The whole part of that is certain. The rest is a probability, and drawing
each document alone would leave the totals to chance. Instead two fractional documents meet and words
move from one to the other until one of them is settled, up or down at random, so that each keeps its
expected share and the source's total does not change. What remains fractional of each small group
meets again one level higher, up to one document for each source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.sources.tables import load_table

# Most often that a document may be repeated on average over its source.
MOST_REPEATS = 3
# Documents that meet in one group, on average.
GROUP = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn. Together they give as many
    words as there are. A source gives at most ``most_repeats`` times its size; what it cannot give
    is shared by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()  # one row for each source
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * F.lit(float(most_repeats))
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    # Sources reach their limits in the order of limit to weight. The first one that need not stop
    # there sets the words that a unit of weight gives.
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    return (totals
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (turn % len(weights) + 1).cast("int")))
            .withColumn("all", F.sum("source_size").over(everything))
            .withColumn("rate", (F.col("all") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything)
                           - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            .withColumn("open", F.col("rate") * F.col("weight") <= limit)
            .withColumn("rate", F.min(F.when(F.col("open"), F.struct(
                (limit / F.col("weight")).alias("at"), "rate"))).over(everything)["rate"])
            .select("source", "source_size",
                    F.coalesce(F.least(limit, F.col("rate") * F.col("weight")), limit).alias("target")))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _meet(state: Column, new: Column, seed: int) -> Column:
    """Move words between the open document and a new one until one of them is settled."""
    def moved(s: Column) -> Column:
        old, new = s["old"], s["new"]
        up = F.least(old["size"] * (1 - old["p"]), new["size"] * new["p"])
        down = F.least(old["size"] * old["p"], new["size"] * (1 - new["p"]))
        drawn = F.pmod(F.xxhash64(old["id"], new["id"], F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
        words = F.when(drawn * (up + down) < down, up).otherwise(-down)
        return _let(words, lambda w: F.struct(with_share(old, w).alias("old"),
                                              with_share(new, -w).alias("new")))

    def with_share(doc: Column, words: Column) -> Column:
        share = doc["p"] + words / doc["size"]
        near = F.when(share < 1e-9, 0.0).when(share > 1 - 1e-9, 1.0).otherwise(share)
        return F.struct(doc["id"].alias("id"), doc["size"].alias("size"), near.alias("p"))

    def settled(s: Column) -> Column:
        first = s["old"]["p"].isin(0.0, 1.0)
        return F.struct(F.when(first, s["new"]).otherwise(s["old"]).alias("open"),
                        F.when(first, s["old"]).otherwise(s["new"]).alias("done"))

    pair = F.struct(state["open"].alias("old"), new.alias("new"))
    return F.when(state["open"].isNull(), F.struct(new.alias("open"), state["done"].alias("done"))) \
        .otherwise(_let(_let(_let(pair, moved), settled), lambda s: F.struct(
            s["open"].alias("open"), F.concat(state["done"], F.array(s["done"])).alias("done"))))


def _settle(open_ones: DataFrame, seed: int) -> DataFrame:
    """Let documents meet level by level; returns source, id, size and ``extra``, 0 or 1.

    ``open_ones`` has source, id, size, p, the stratum that a document first meets others in, and the
    number of ``groups`` in that stratum.
    """
    document = "struct<id:bigint,size:double,p:double>"
    none = F.struct(F.lit(None).cast(document).alias("open"),
                    F.array().cast(f"array<{document}>").alias("done"))
    done, level = [], 0
    while True:
        met = (open_ones
               .groupBy("source", "stratum",
                        F.pmod(F.xxhash64("id", F.lit(seed + level)), "groups").alias("group"))
               .agg(F.max("groups").alias("groups"),
                    F.sort_array(F.collect_list(F.struct("size", "id", "p")), False).alias("docs"))
               .select("source", "groups", F.aggregate(
                   F.transform("docs", lambda d: F.struct(d["id"].alias("id"), d["size"].alias("size"),
                                                          d["p"].alias("p"))),
                   none, lambda state, new: _meet(state, new, seed)).alias("met")))
        met = stored(met, "mix-groups")
        done.append(met.select("source", F.inline("met.done")))
        open_ones = met.select("source", "met.open.*")
        if level and most <= GROUP:
            break
        # Each group leaves one document open.
        counts = met.groupBy("source").count()
        most = counts.agg(F.max("count")).first()[0]
        if most is None:
            break
        open_ones = open_ones.withColumn("stratum", F.lit(0))
        if most <= GROUP:
            open_ones = open_ones.withColumn("groups", F.lit(1).cast("long"))
        else:
            open_ones = (open_ones.alias("o").join(counts.alias("c"), F.col("o.source").eqNullSafe(
                F.col("c.source"))).select("o.*", F.ceil(F.col("count") / GROUP).alias("groups")))
        level += 1
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    done.append(open_ones.withColumn("p", (drawn < F.col("p")).cast("double")))
    return reduce(DataFrame.union, done).select("source", "id", "size",
                                                F.col("p").cast("int").alias("extra"))


def round_shares(shares: DataFrame, seed: int = 1) -> DataFrame:
    """Round each probability to 0 or 1, keeping the words that each source gives in all.

    ``shares`` has source, id (unique), size over 0 and p between 0 and 1. Returns id and ``extra``.
    A source's long documents are settled first, and the shorter ones make up for what the last of
    them leaves over, so its total changes by about one short document. The outcome depends only on
    the rows and the seed.
    """
    means = shares.groupBy("source").agg(F.avg("size").alias("mean"))
    tier = F.when(F.col("size") > 2 * F.col("mean"), 0).when(2 * F.col("size") > F.col("mean"), 1)
    tiered = (
        shares.alias("s").join(means.alias("m"), F.col("s.source").eqNullSafe(F.col("m.source")))
        .select("s.source", F.col("id").cast("long"), F.col("size").cast("double"),
                F.col("p").cast("double"), tier.otherwise(2).alias("tier"))
        .withColumn("stratum", F.floor(F.log2("size"))))  # documents of like size meet first
    # What all turns need to know of a source is joined at once: every table sent to all tasks takes
    # some megabytes of the driver's memory, however small it is.
    strata = (tiered.groupBy("source", "tier", "stratum")
              .agg(F.ceil(F.count("*") / GROUP).alias("groups"), F.sum("size").alias("room"))
              .withColumn("room", F.sum("room").over(Window.partitionBy("source", "tier"))))
    tiered = stored(
        tiered.alias("d").join(strata.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                               & (F.col("d.tier") == F.col("s.tier"))
                               & (F.col("d.stratum") == F.col("s.stratum")))
        .select("d.*", "groups", "room"), "mix-shares")
    done = None
    for turn in range(3):
        own = tiered.where(F.col("tier") == turn).drop("tier")
        if done is not None:
            owed = (tiered.where(F.col("tier") < turn)
                    .select("source", (F.col("size") * F.col("p")).alias("words"))
                    .union(done.select("source", -F.col("size") * F.col("extra")))
                    .groupBy("source").agg(F.sum("words").alias("owed")))
            own = (own.alias("d").join(owed.alias("o"),
                                       F.col("d.source").eqNullSafe(F.col("o.source")), "left")
                   .select("d.source", "id", "size", F.greatest(F.lit(0.0), F.least(
                       F.lit(1.0), F.col("p") + F.coalesce(F.col("owed") / F.col("room"),
                                                           F.lit(0.0)))).alias("p"),
                       "stratum", "groups"))
        settled = _settle(own, seed)
        done = settled if done is None else done.union(settled)
    return done.select("id", "extra")


def row_hash(documents: DataFrame) -> Column:
    """A hash of all columns; only equal rows share it."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns])


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                most_repeats: int = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """How often the mix takes each row: doc_id, row_hash, size, source_size, target and ``copies``.

    ``size`` counts the words of the whole text, none if it is null. Documents without words are not
    taken; nor is anything taken from an empty table. Every row is sized and drawn by itself, also if it
    has no doc_id or repeats another row.
    """
    # Equal rows are counted, then numbered, so that each has an id.
    sizes = stored(documents.select(
        "doc_id", "source", row_hash(documents).alias("row_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "row_hash", "size").count()
        .withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
        .select("doc_id", "source", "row_hash", "size", F.xxhash64("row_hash", "number").alias("id")),
        "mix-sizes")
    targets = source_targets(sizes, weights, most_repeats)
    wanted = stored(sizes.alias("d").join(targets.alias("t"),
                                          F.col("d.source").eqNullSafe(F.col("t.source")))
                    .select("id", "doc_id", "row_hash", "d.source", "size", "source_size", "target",
                            F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
                            .otherwise(0.0).alias("times")), "mix-wanted")
    part = F.col("times") - F.floor("times")
    extra = round_shares(wanted.where((part > 0) & (F.col("size") > 0)).select(
        "source", "id", "size", part.alias("p")), seed)
    # Should two ids ever be the same, their rows share a draw.
    return (wanted.join(extra.groupBy("id").agg(F.max("extra").alias("extra")), "id", "left")
            .select("doc_id", "row_hash", "size", "source_size", "target",
                    (F.floor("times") + F.coalesce("extra", F.lit(0))).alias("copies")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    mix = mix_sources(load_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))
