"""Merkle manifest of a dataset: one root digest vouches for every row.

Rows are the leaves of a tree per group, ordered by their key, and the roots of
these trees are the leaves of a last one. On every level a node that begins a
run asks for its siblings by their computed positions, an equijoin of the level
with itself, and becomes the parent of the run. Whoever has a row, the digests
beside its path and the root can tell whether the row is the one that was
published, without any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import materialize

#: Nodes that one parent digests.
FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and its value, or ``-`` if NULL."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


def _digest_of(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, each row's position in its ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks; only the number of rows of each tree in each
    task is added up, so a tree may be as large as the table.
    """
    placed = materialize(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("_row", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_row", 33))
    of_tree = Window.partitionBy("tree")
    parts = placed.groupBy("_part", "tree").agg(F.min("_row").alias("_first"), F.count("*").alias("n")).select(
        "_part", "tree", "_first", F.sum("n").over(of_tree).alias("size"),
        (F.sum("n").over(of_tree.orderBy("_part")) - F.col("n")).alias("_before"))
    return placed.join(parts, ["_part", "tree"]).withColumn("at", F.col("_row") - F.col("_first") + F.col("_before")).drop(
        "_part", "_row", "_first", "_before")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level above ``nodes(tree, size, at, digest)``, with the digests of each parent's ``children``."""
    own = F.least(F.col("at") + fanout, F.col("size")) - 1
    asked = nodes.where(F.col("at") % fanout == 0).select(
        "tree", "size", F.col("at").alias("first"), F.explode(F.sequence("at", own)).alias("at"))
    runs = asked.join(nodes.select("tree", "at", "digest"), ["tree", "at"]).groupBy("tree", "size", "first").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda n: n["digest"]).alias("children"))
    return runs.select("tree", F.ceil(F.col("size") / fanout).alias("size"), F.expr(f"first div {fanout}").alias("at"),
                       _digest_of(F.col("children")).alias("digest"), "children")


def merkle_levels(leaves: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """All levels of the trees over numbered ``leaves``, from these up to the tallest tree's root.

    Every tree ends at the level where it has a single node, which is its root.
    """
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(materialize(_parents(levels[-1].where("size > 1"), fanout)))
        largest = -(-largest // fanout)
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of each tree's root."""
    roots = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.unionByName(level.where("size = 1").select("tree", "digest"))
    return roots


def with_paths(levels: list[DataFrame], roots: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The leaves with what ``roots(tree, subroot, path)`` says of their tree, and ``path`` led down to each leaf.

    A path lists, from the leaf upwards, the joined digests of the siblings
    ``before`` and ``after`` each node.
    """
    slot = (F.col("at") % fanout).cast("int")
    beside = F.struct(
        F.array_join(F.slice("children", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("children", slot + 2, F.lit(fanout)), "").alias("after"))
    above = None
    for level in reversed(levels):
        nodes = level.drop("children")
        placed = nodes.where("size = 1").join(roots, "tree")
        if above is not None:
            up = above.select("tree", F.col("at").alias("_up"), "children", "subroot", F.col("path").alias("_path"))
            placed = placed.unionByName(
                nodes.where("size > 1").withColumn("_up", F.expr(f"at div {fanout}")).join(up, ["tree", "_up"])
                .withColumn("path", F.concat(F.array(beside), "_path")).drop("_up", "_path", "children"))
        above = placed if level is levels[0] else materialize(level.select("tree", "at", "children").join(
            placed.select("tree", "at", "subroot", "path"), ["tree", "at"]))
    return above


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def verified_rows(docs: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of every row against it.

    ``docs`` has the columns of ``documents`` and ``received_text``, the text as
    some reader got it. There is one tree per ``lang``, ordered by ``doc_id``.
    Returns per row ``doc_id``, ``leaf``, ``subroot`` (its tree's root),
    ``root``, ``path`` (see ``with_paths``), ``folded_root``, which follows from
    the received text, and ``verified``: whether that is the root.

    NULLs in any column are part of a row's digest; NULL languages form a tree
    of their own. Rows without a ``doc_id`` come first. Repeated rows are leaves
    like any other, side by side. An empty table has no rows and no root.
    Further columns are ignored.
    """
    own = row_digest(*map(F.col, FIELDS))
    received = row_digest(*map(F.col, FIELDS[:-1]), F.col("received_text"))
    # A prefix keeps NULL apart from every language, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    digests = docs.select("doc_id", "text", "received_text", tree.alias("tree"), own.alias("digest"), received.alias("other")).select(
        "doc_id", "tree", "digest", F.when(F.col("text").eqNullSafe(F.col("received_text")), F.col("digest")).otherwise(F.col("other")).alias("received"))
    levels = merkle_levels(_numbered(materialize(digests), "doc_id", "digest", "received"), fanout)
    subroots = tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    top = merkle_levels(_numbered(subroots, "of"), fanout)
    root = tree_roots(top).first()
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    paths = with_paths(top, tree_roots(top).select("tree", F.lit(None).cast("string").alias("subroot"), no_path.alias("path")), fanout)
    leaves = with_paths(levels, paths.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "path"), fanout)
    return leaves.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "path",
        folded(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_digests(docs: DataFrame) -> DataFrame:
    """``verified_rows`` with each path shortened to its digest, ``proof_sha256``."""
    proof = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return verified_rows(docs).select("doc_id", "leaf", "subroot", "root", _digest_of(proof).alias("proof_sha256"), "folded_root", "verified")
