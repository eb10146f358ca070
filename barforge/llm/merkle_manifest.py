"""Merkle manifest of a dataset: one hash that proves every row, and a proof for each row.

Rows are leaves, every run of ``FANOUT`` neighbours is hashed into a parent, and
so on up to one hash a language and one for the dataset.  A parent hashes its
children one after the other, so its state before a child depends only on the
children to the left.  Parents keep a copy of that state for every child slot.
To check a row, its leaf is folded upwards: the copied state takes the leaf found
now and the siblings to the right, never those to the left again.

Trees are built in blocks of ``SPAN`` neighbours.  One task hashes a block up to
one node, and the nodes of all blocks are the next, ``SPAN`` times smaller table.
On the way down each block gets the path of its top node from the table above.
No task holds more than one block, however large a language is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.config import run_folder, ship_by_value

FANOUT = 2
SPAN = FANOUT ** 10

NODE = "tree string, place long, total long, digest string"
PATH = "tree string, place long, subroot string, root string, lefts array<string>, rights array<string>"
CHECKED = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
           "folded_root string, verified boolean")

ROW_BITS = 33           # monotonically_increasing_id: partition number above, row number below


def leaf_hash(*values: str | Column) -> Column:
    """Hash of a row's values: each as its UTF-8 byte count, a colon and its text; null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    fields = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
              for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def height(total: int) -> int:
    """Levels above ``total`` neighbours, up to one node or the top of a block."""
    levels = 0
    while total > 1 and FANOUT ** levels < SPAN:
        total, levels = -(-total // FANOUT), levels + 1
    return levels


class Block:
    """The tree over neighbouring nodes, with every parent's hash state before each of its children."""

    def __init__(self, digests: list[bytes], total: int):
        self.levels, self.before = [digests], []
        for _ in range(height(total)):
            states, parents = [], []
            for at in range(0, len(self.levels[-1]), FANOUT):
                state = sha256()
                for child in self.levels[-1][at:at + FANOUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.before.append(states)
            self.levels.append(parents)

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """What stands to the left and to the right of a node and of each node above it, below the top."""
        for level in self.levels[:-1]:
            run = at - at % FANOUT
            yield b"".join(level[run:at]), b"".join(level[at + 1:run + FANOUT])
            at //= FANOUT

    def fold(self, at: int, digest: bytes) -> bytes:
        """The top node if the node at a place were ``digest``."""
        for level, states in zip(self.levels, self.before):
            state = states[at].copy()
            state.update(digest)
            state.update(b"".join(level[at + 1:at - at % FANOUT + FANOUT]))
            digest, at = state.hexdigest().encode(), at // FANOUT
        return digest


def block_of(nodes: pa.Table) -> Block:
    return Block([x.encode() for x in nodes["digest"].to_pylist()], nodes["total"][0].as_py())


def top_nodes(nodes: pa.Table) -> pa.Table:
    """The one node above a block."""
    nodes = nodes.sort_by("place")
    tree, place, total = (nodes[c][0].as_py() for c in ("tree", "place", "total"))
    top = block_of(nodes).levels[-1][0].decode()
    return pa.table({"tree": [tree], "place": [place // SPAN], "total": [-(-total // SPAN)], "digest": [top]})


def paths_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The path of every node of a block, from the path of its top node."""
    nodes = nodes.sort_by("place")
    block, top = block_of(nodes), above.to_pylist()[0]
    lefts, rights = [], []
    for at in range(len(nodes)):
        pairs = list(block.siblings(at))
        lefts.append([a.decode() for a, _ in pairs] + top["lefts"])
        rights.append([b.decode() for _, b in pairs] + top["rights"])
    same = {c: [top[c]] * len(nodes) for c in ("subroot", "root")}
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], **same,
                     "lefts": pa.array(lefts, pa.list_(pa.string())), "rights": pa.array(rights, pa.list_(pa.string()))})


def check_rows(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and check of every leaf of a block."""
    leaves = leaves.sort_by("place")
    block, top = block_of(leaves), above.to_pylist()[0]
    higher = [(sha256(a.encode()), b.encode()) for a, b in zip(top["lefts"], top["rights"])]
    others = "".join(a + b for a, b in zip(top["lefts"], top["rights"])).encode()
    proofs, folded = [], []
    for at, found in enumerate(leaves["found"].to_pylist()):
        proofs.append(sha256(b"".join(a + b for a, b in block.siblings(at)) + others).hexdigest())
        digest = block.fold(at, found.encode())
        for before, right in higher:
            state = before.copy()
            state.update(digest)
            state.update(right)
            digest = state.hexdigest().encode()
        folded.append(digest.decode())
    n = len(leaves)
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": [top["subroot"]] * n,
                     "root": [top["root"]] * n, "proof_sha256": proofs, "folded_root": folded,
                     "verified": [digest == top["root"] for digest in folded]})


def placed(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` (from 0, in the given order) and the tree's ``total``.

    Rows are dealt by ranges, so a tree of any size spreads over all tasks;
    only the counts of each range are added up across tasks.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt.withColumn("_row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(folder)
    stored = nodes.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_row", ROW_BITS))
    counts = stored.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
                           .alias("_shift"), F.sum("_n").over(tree).alias("total"))
    return (stored.join(starts, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))


def in_blocks(nodes: DataFrame, place: Column):
    return nodes.groupBy("tree", place.alias("_block"))


def climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of theirs, up to one node a tree."""
    levels = [nodes]
    while not levels[-1].where("total > 1").isEmpty():
        below = levels[-1].select("tree", "place", "total", "digest")
        tops = in_blocks(below, F.expr(f"place div {SPAN}")).applyInArrow(top_nodes_of_group, NODE)
        tops.write.mode("overwrite").parquet(f"{folder}/{len(levels)}")
        levels.append(nodes.sparkSession.read.parquet(f"{folder}/{len(levels)}"))
    return levels


def top_nodes_of_group(nodes: pa.Table) -> pa.Table:
    return top_nodes(nodes.select(["tree", "place", "total", "digest"]))


def descend(nodes: DataFrame, above: DataFrame, step, schema: str) -> DataFrame:
    """``step`` for every block of ``nodes`` with the path of its top node."""
    return in_blocks(nodes, F.expr(f"place div {SPAN}")).cogroup(in_blocks(above, F.col("place"))).applyInArrow(
        step, schema)


def check(leaves: DataFrame) -> DataFrame:
    """Proof of every row, and whether the row as found now still gives the dataset's root.

    ``leaves`` holds ``doc_id``, ``lang``, the ``leaf`` of the row as it was
    listed (see :func:`leaf_hash`) and ``found``, that of the row as it is now.
    Leaves stand in a tree for each language in ascending order of ``doc_id``,
    nulls first and equal ids by their hashes; the trees' roots, in the order of
    the languages, null first, are hashed into ``root`` in the same way.
    ``proof_sha256`` is the hash of all siblings from the leaf up to the root,
    ``folded_root`` the root that ``found`` leads to.  An empty table has no rows.
    """
    ship_by_value()
    spark = leaves.sparkSession
    folder = run_folder(spark, "merkle")
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang"))
    listed = leaves.select(tree.alias("tree"), F.col("doc_id").cast("long"), F.col("leaf").alias("digest"), "found")
    listed.write.mode("overwrite").parquet(f"{folder}/leaves")      # texts are read once
    rows = climb(placed(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "digest"], f"{folder}/rows"),
                 f"{folder}/languages")
    tops = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
    langs = climb(placed(tops, ["lang"], f"{folder}/tops"), f"{folder}/dataset")
    none = F.array().cast("array<string>")
    paths = langs[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                             none.alias("lefts"), none.alias("rights"))
    for nodes in reversed(langs[:-1]):
        paths = descend(nodes, paths, paths_down, PATH)
    paths = langs[0].join(paths.drop("tree", "subroot"), "place").select(
        F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"),
        "root", "lefts", "rights")
    for nodes in reversed(rows[1:-1]):
        paths = descend(nodes, paths, paths_down, PATH)
    return descend(rows[0], paths, check_rows, CHECKED)
