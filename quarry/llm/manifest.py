"""A Merkle manifest of a corpus: one digest that vouches for every document.

Documents are the leaves of one tree for each source, and the sources' roots are the leaves of a last
tree. Every node is labelled with the interval of leaf ranks that it covers. A node's parent is then the
one node a level up whose interval holds its own, found by a join on the bucket of that level. What the
parent's interval holds beside the node's own are the node's siblings. The siblings on the way to the
root prove that a document is part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

# Neighbouring nodes that share a parent.
FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' values, each with its length in bytes before it, or ``-`` if null."""
    coded = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
             for v in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*coded), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``first`` and ``last``, both the row's rank in its tree from 0, and ``size``, the tree's rows.

    Rows are dealt out by ranges of tree and order together, so a large tree takes many tasks.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")  # one row for each partition that holds a part of the tree
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
             .select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"),
                     F.sum("n").over(tree).alias("size")))
    rank = F.col("at") + F.col("shift")
    return (placed.join(parts, ["tree", "part"]).withColumn("first", rank).withColumn("last", rank)
            .drop("at", "part", "shift"))


def _bucket(width: int) -> Column:
    return F.floor(F.col("first") / F.lit(width)).alias("bucket")


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The nodes of every level, leaves first; a tree ends where one node covers it."""
    levels, width = [leaves], 1
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > width:
        below, width = levels[-1].where(F.col("size") > width), width * FAN_OUT
        children = F.sort_array(F.collect_list(F.struct("first", "last", "digest")))
        levels.append(stored(
            below.groupBy("tree", "size", _bucket(width)).agg(children.alias("children"))
            .select("tree", "size", F.col("children")[0]["first"].alias("first"),
                    F.element_at("children", -1)["last"].alias("last"), "children",
                    F.sha2(_joined(F.col("children.digest")), 256).alias("digest")), name))
    return levels


def _with_steps(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Add ``steps`` to the leaves: the siblings to the left and right, level by level.

    ``roots`` holds, for each tree, the steps from its root onwards and columns for all its leaves.
    """
    extra = [c for c in roots.columns if c != "tree"]
    above = None
    for level in reversed(range(len(levels))):
        nodes, width = levels[level], FAN_OUT ** (level + 1)
        found = (nodes.where("first = 0 and last = size - 1").join(roots, "tree")
                 .select(*nodes.columns, *extra))
        if above is not None:
            parents = above.select("tree", _bucket(width), F.col("first").alias("from"),
                                   F.col("last").alias("to"), F.col("children").alias("run"), *extra)
            beside = lambda own: _joined(F.transform(F.filter("run", own), lambda c: c["digest"]))
            step = F.struct(beside(lambda c: c["last"] < F.col("first")).alias("left"),
                            beside(lambda c: c["first"] > F.col("last")).alias("right"))
            inner = (nodes.select("*", _bucket(width)).join(parents, ["tree", "bucket"])
                     .where("first >= from and last <= to")
                     .withColumn("steps", F.concat(F.array(step), "steps")))
            found = found.union(inner.select(*nodes.columns, *extra))
        above = found
    return above


def prove_documents(documents: DataFrame, received: str = "text") -> DataFrame:
    """Digests, proof and check of every document.

    ``received`` names the column with the text as it arrived, which is checked against the manifest of
    the texts in ``text``. Returns one row for each row of ``documents``: doc_id; leaf, the document's
    digest; subroot, its source's; root, that of all documents; proof_sha256, a digest of the siblings on
    the way up; folded_root, the root that follows from the text received and those siblings; and
    verified, whether that is the root.

    Leaves ascend by doc_id, a missing one first, and rows that share one by their digests. A null in any
    field differs from an empty one. Rows without a source form a tree of their own, before the others.
    """
    fields = [F.col(f) for f in FIELDS]
    arrived = leaf_digest(*fields[:-1], F.col(received))
    leaves = (documents.withColumn("digest", leaf_digest(*fields))
              .withColumn("arrived", F.when(F.col(received).eqNullSafe(F.col("text")), F.col("digest"))
                          .otherwise(arrived))
              # A prefix keeps the missing source apart from the empty one, and before it.
              .select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id",
                      "digest", "arrived"))
    levels = _levels(_ranked(leaves, ["doc_id", "digest"], "leaves"), "source-nodes")

    whole = F.lit("").alias("tree")
    subroots = None
    for nodes in levels:
        own = nodes.where("first = 0 and last = size - 1").select(
            whole, F.col("tree").alias("source"), "digest")
        subroots = own if subroots is None else subroots.union(own)
    above = _levels(_ranked(subroots, ["source"], "subroots"), "upper-nodes")
    top = above[-1].select("digest").first()  # one digest
    start = documents.sparkSession.range(1).select(whole, F.array().cast(_STEPS).alias("steps"))
    roots = stored(_with_steps(above, start).select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), "steps"), "subroot-steps")

    root = F.lit(top["digest"] if top else None).cast("string")
    siblings = _joined(F.transform("steps", lambda s: F.concat(s["left"], s["right"])))
    folded = F.aggregate("steps", F.col("arrived"),
                         lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))
    return (_with_steps(levels, roots)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                    F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
