"""Exact Jaccard join of word n-gram sets by set relations.

Sets are kept in the order of their elements' hashes.  Two sets of likeness 0.9
differ in few elements, so if that order is cut into more blocks than they can
differ in, one block at the same position is equal in both.  Index lists hold
such blocks by size class, position and content; a set meets only the lists
that its own blocks name and skips all others.  As there are some blocks to
spare, linked sets have several lists in common, and each set also skips its
longest lists: a passage that many texts share then brings none together.

Sets that meet form groups.  In a group one set's answers are computed in full
and those of the others derived from them: sets linked to it belong together
without comparison, and the Jaccard distance, being a metric, tells which of
the others any of them can still be linked to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.config import run_folder, ship_by_value
from barforge.llm.columns import read_documents
from barforge.llm.window_hashes import map_rows, mix, window_hashes, word_hashes

SPARE = 2               # blocks beyond the possible differences, and one more for every
SPARE_STEP = 4          # so many differences: as many lists can be skipped
GROUP_BLOCK = 1000      # sets of one group that a task compares with as many others

MARK = np.uint64(0xD6E8FEB86659FD93)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    """Sets of ``words``-word n-grams are linked when their intersection is ``percent`` of their union or more."""

    words: int = 3
    percent: int = 90


RULE = Rule()


def ngram_set(text: str | None, rule: Rule) -> np.ndarray:
    """Ascending hashes of the distinct word n-grams of a text; all its words as one if they are fewer."""
    words = word_hashes((text or "").encode().translate(LOWER))
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(rule.words, len(words))))


def size_classes(most: int, percent: int) -> list[int]:
    """Lower bounds of size classes; linked sets lie in one class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return bounds


def block_keys(elements: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """The index lists of a set, its own size class's and the next smaller one's, and how many of them it can skip."""
    bounds, lists = size_classes(len(elements), percent), []
    own, mixed = len(bounds) - 2, np.concatenate([[np.uint64(0)], np.cumsum(mix(elements, MARK))])
    for k in {own, max(own - 1, 0)}:
        # The smaller of two linked sets bounds how many elements only one of them has.
        differ = (bounds[k + 1] - 1) * (100 - percent) // percent
        if not differ:
            continue        # linked sets of this class are equal
        spare = SPARE + differ // SPARE_STEP
        blocks = differ + 1 + spare
        cuts = np.searchsorted(elements >> np.uint64(32), -(-(np.arange(blocks + 1) << 32) // blocks))
        filled = np.diff(cuts) > 0
        skip = spare - int(blocks - filled.sum())       # an empty block needs no list, but counts as skipped
        if skip < 0:
            filled[:], skip = True, 0
        content = mixed[cuts[1:]] - mixed[cuts[:-1]]
        places = (np.arange(blocks) + (k << 32)).astype(np.uint64)
        lists.append((skip, mix(content, places)[filled].view(np.int64)))
    return lists


def index_sets(batch: pa.RecordBatch, rule: Rule) -> list:
    """``doc_id, n_shingles, set_id`` for every document; equal sets have equal ids."""
    sizes, ids = [], []
    for text in batch.column("text").to_pylist():
        elements = ngram_set(text, rule)
        sizes.append(len(elements))
        ids.append(int(mix(mix(elements, MARK).sum(keepdims=True), np.uint64(len(elements))).view(np.int64)[0]))
    return [batch.column("doc_id"), sizes, ids]


def list_blocks(batch: pa.RecordBatch, rule: Rule) -> list:
    """``set_id, skip, key`` for every index list of every set."""
    ids, skips, keys = [], [], [np.empty(0, np.int64)]
    for set_id, text in zip(batch.column("set_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
        for skip, own in block_keys(ngram_set(text, rule), rule.percent):
            ids.append(np.full(len(own), set_id, np.int64))
            skips.append(np.full(len(own), skip, np.int32))
            keys.append(own)
    return [np.concatenate([keys[0], *ids]), np.concatenate([np.empty(0, np.int32), *skips]), np.concatenate(keys)]


def short_lists(postings: DataFrame) -> DataFrame:
    """``set_id, key`` of the lists that sets have in common, without each set's ``skip`` longest.

    Linked sets share more lists than either skips.  Both rank lists alike, so
    the shortest one that they share stays with both.
    """
    shared = postings.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    longest = Window.partitionBy("set_id", "skip").orderBy(F.desc("n"), "key")
    return shared.withColumn("nth", F.row_number().over(longest)).where("nth > skip").select("set_id", "key")


def meetings(postings: DataFrame) -> DataFrame:
    """An edge from every set in an index list to the list's first set."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, first = None, 0
        for batch in batches:
            key, node = (batch.column(c).to_numpy() for c in ("key", "set_id"))
            if not len(key):
                continue
            starts = np.concatenate([[key[0] != last_key], key[1:] != key[:-1]])
            at = np.maximum.accumulate(np.where(starts, np.arange(len(key)), -1))
            heads = np.where(at < 0, first, node[at])
            last_key, first = key[-1], heads[-1]
            apart = heads != node
            pairs = np.unique(np.stack([node[apart], heads[apart]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (postings.repartition("key").sortWithinPartitions("key", "set_id")
            .mapInArrow(run, "a long, b long").distinct())


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``), its root the least node it is joined to.

    Alternates the two star operations: every node's larger neighbours, then
    all its smaller ones, are tied to its least neighbour, until nothing
    changes.  Each round is a table under ``folder``, so lineage stays short.
    """
    spark, seen, step = edges.sparkSession, None, 0
    edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(
    ).write.mode("overwrite").parquet(f"{folder}/0")
    while True:
        now = spark.read.parquet(f"{folder}/{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = state, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                            .alias("e")).select("e.*").where("a <> b").distinct()
        small.write.mode("overwrite").parquet(f"{folder}/{step}")


def overlaps(one: np.ndarray, elements: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many elements of ``one`` each of ``n`` sets has; ``owners`` says whose ``elements`` are."""
    at = np.minimum(np.searchsorted(one, elements), len(one) - 1)
    return np.bincount(owners[one[at] == elements], minlength=n)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the number of the first set that it is joined to by links."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    root, reach = np.full(n, -1), (100 - percent) / 100 + 1e-9
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start], far, queue = start, None, [start]
        while queue:
            one = queue.pop()
            open_ = root < 0
            if far is not None:     # answers derived from the first set's: who is too near or too far for a link
                open_ &= np.abs(far - far[one]) <= reach
                open_ &= (100 * sizes >= percent * sizes[one]) & (100 * sizes[one] >= percent * sizes)
            at = np.flatnonzero(open_)
            if not len(at):
                if far is None:
                    break
                continue
            common = overlaps(sets[one], np.concatenate([sets[k] for k in at]),
                              np.repeat(np.arange(len(at)), sizes[at]), len(at))
            union = sizes[at] + sizes[one] - common
            if far is None:
                far = np.zeros(n)
                far[at] = 1 - common / union
            joined = at[100 * common >= percent * union]
            root[joined] = start
            queue.extend(joined.tolist())
    return root


def link_sets(docs: DataFrame, members: DataFrame, rule: Rule) -> DataFrame:
    """Edges (``a, b``) that join linked sets; ``members`` has ``doc_id, set_id, root, part, parts``.

    A group of up to ``GROUP_BLOCK`` sets is compared in one task.  A larger one
    is cut into blocks in order of size, and every two blocks that have sets of
    near sizes meet in a task of their own.
    """
    ship_by_value()
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    tasks = members.select("doc_id", "set_id", "root", F.explode(F.transform(other, lambda o: F.struct(
        F.least(o, "part").alias("i"), F.greatest(o, "part").alias("j")))).alias("pair"))
    texts = docs.join(tasks.groupBy("doc_id", "set_id", "root").agg(F.collect_list("pair").alias("pairs")), "doc_id")
    as_sets = lambda batch: [*(batch.column(c) for c in ("set_id", "root", "pairs")),
                             [ngram_set(t, rule).tobytes() for t in batch.column("text").to_pylist()]]
    sets = map_rows(texts.select("set_id", "root", "pairs", "text"),
                    "set_id long, root long, pairs array<struct<i:int,j:int>>, elements binary", as_sets)
    dealt = sets.select("set_id", "elements", "root", F.explode("pairs").alias("pair")).select(
        "root", "pair.i", "pair.j", "set_id", "elements")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer() -> pa.RecordBatch:
            roots = linked_groups(sets, rule.percent)
            tied = [(ids[k], ids[r]) for k, r in enumerate(roots) if r != k]
            return pa.RecordBatch.from_arrays([pa.array([t[k] for t in tied], pa.int64()) for k in (0, 1)], ["a", "b"])

        task, ids, sets = None, [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:3] != task:
                    if len(ids) > 1:
                        yield answer()
                    task, ids, sets = row[:3], [], []
                ids.append(row[3])
                sets.append(np.frombuffer(row[4], np.uint64))
        if len(ids) > 1:
            yield answer()

    return (dealt.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "set_id")
            .mapInArrow(run, "a long, b long"))


def near_copies(docs: DataFrame, rule: Rule = RULE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Documents are linked as ``rule`` says, by default from a likeness of 0.9 on;
    ``component_id`` is the least ``doc_id`` reachable by links.  Texts without
    words, null ones included, are linked with nothing.  Rows should have
    distinct ids; a null id is its own component unless linked to a lesser one.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "set-join")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    map_rows(docs, "doc_id long, n_shingles long, set_id long",
             lambda batch: index_sets(batch, rule)).write.mode("overwrite").parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    classes = index.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    once = docs.join(classes.select("doc_id", "set_id"), "doc_id").select("set_id", "text")
    postings = map_rows(once, "set_id long, skip int, key long", lambda batch: list_blocks(batch, rule))
    met = components(meetings(short_lists(postings)), f"{folder}/met")

    nodes = met.unionByName(met.select(F.col("root").alias("node"), "root").distinct())
    members = nodes.join(classes, nodes["node"] == classes["set_id"])
    counted = members.join(members.groupBy("root").agg(F.count("*").alias("n")), "root")
    parts = F.ceil(F.col("n") / GROUP_BLOCK).cast("int")
    part = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    members = counted.select("doc_id", "set_id", "root", part.alias("part"), parts.alias("parts"))
    linked = components(link_sets(docs, members, rule), f"{folder}/linked")

    tied = index.join(linked, index["set_id"] == linked["node"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("class"))
    least = tied.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return tied.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and group of near copies of every stored document."""
    return near_copies(read_documents(spark, tables_dir))
