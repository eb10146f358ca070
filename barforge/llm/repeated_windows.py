"""Removal of repeated passages by level-wise doubling.

A window of words can only be repeated if the windows of half its length in it
are.  So windows of ``HALF`` words are counted first, one for every stretch of
text: the one with the least hash, which is the same wherever the stretch
occurs.  Windows that are unique at this length end there; only what lies
around repeated ones is extended to full length and counted again.

A count that ends at one names the only place of its window.  Tasks therefore
learn which windows are unique, and no window is ever joined to its copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from barforge.config import run_folder
from barforge.llm.columns import free_name, read_documents, split_words
from barforge.llm.window_hashes import map_rows, window_hashes, word_hashes

WINDOW = 35                     # words
HALF = (WINDOW + 1) // 2

PLACES = "hash long, row long, place int"


def chosen_halves(halves: np.ndarray) -> np.ndarray:
    """For every full window, the place of the half window in it that has the least hash."""
    span = WINDOW - HALF + 1
    if len(halves) < span:
        return np.empty(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(halves, span)
    return np.arange(len(inside)) + inside.argmin(1)


def texts(batch: pa.RecordBatch) -> list[bytes]:
    return [(t or "").encode() for t in batch.column("text").to_pylist()]


def places(rows: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> list:
    """Columns of ``PLACES`` from the hashes and places of every row."""
    if not found:
        return [[], [], []]
    return [pa.array(np.concatenate([h for h, _ in found]).view(np.int64)),
            pa.array(np.repeat(np.array(rows, np.int64), [len(h) for h, _ in found])),
            pa.array(np.concatenate([p for _, p in found]).astype(np.int32))]


def half_windows(batch: pa.RecordBatch) -> list:
    found = []
    for text in texts(batch):
        halves = window_hashes(word_hashes(text), HALF)
        at = np.unique(chosen_halves(halves))
        found.append((halves[at], at))
    return places(batch.column("row").to_pylist(), found)


def full_windows(batch: pa.RecordBatch) -> list:
    found = []
    for text, runs in zip(texts(batch), batch.column("runs").to_pylist(), strict=True):
        at = unroll(runs)
        found.append((window_hashes(word_hashes(text), WINDOW)[at], at))
    return places(batch.column("row").to_pylist(), found)


def unroll(runs: list[int]) -> np.ndarray:
    """The numbers in ``[start, end, start, end, ...]``."""
    return np.concatenate([np.arange(a, b) for a, b in zip(runs[::2], runs[1::2], strict=True)] or [np.empty(0, int)])


def as_runs(mask: np.ndarray) -> list[int]:
    """Where a mask is set, as ``[start, end, start, end, ...]``."""
    return np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))).tolist()


def unique_places(windows: DataFrame) -> DataFrame:
    """For every row, the places whose window occurs nowhere else (``row, alone``)."""
    once = windows.groupBy("hash").agg(F.count("*").alias("n"), F.min("row").alias("row"),
                                       F.min("place").alias("place")).where("n = 1")
    return once.groupBy("row").agg(F.collect_list("place").alias("alone"))


def extendable(batch: pa.RecordBatch) -> list:
    """The batch with ``runs`` of full windows whose half window is repeated, in place of ``alone``."""
    runs = []
    for text, alone in zip(texts(batch), batch.column("alone").to_pylist(), strict=True):
        chosen = chosen_halves(window_hashes(word_hashes(text), HALF))
        runs.append(as_runs(~np.isin(chosen, np.array(alone or [], np.int64))))
    return [*(c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "alone"), runs]


def without_repeats(batch: pa.RecordBatch) -> list:
    """The batch with repeated words cut out of ``text`` and counted in ``n_removed``."""
    kept, removed = [], []
    for text, runs, alone in zip(texts(batch), batch.column("runs").to_pylist(),
                                 batch.column("alone").to_pylist(), strict=True):
        words, at = text.split(), unroll(runs)
        at = at[~np.isin(at, np.array(alone or [], np.int64))]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + WINDOW, -1)
        gone = np.cumsum(edges[:-1]) > 0
        removed.append(int(gone.sum()))
        kept.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g).decode()
                    if removed[-1] else text.decode())
    rest = (c for c, name in zip(batch.columns, batch.schema.names, strict=True)
            if name not in ("text", "runs", "alone"))
    return [*rest, kept, removed]


def cut_repeats(docs: DataFrame, digest_only: bool = False) -> DataFrame:
    """``docs`` without the words of windows that occur twice or more, and their number in ``_removed``.

    Where ``docs`` has such a column, underscores follow the name.

    Windows are judged on ``docs`` as it comes, same row included.  A text that
    loses words becomes its other words joined by blanks; any other text, null
    and empty ones included, stays as it is.  Repeated rows are copies of each
    other like any texts, and no column but ``text`` is changed.

    With ``digest_only``, just ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` are returned, and texts without repeats are not stored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    # A row is known by the hash of its id and text: equal rows hold equal windows, so they may share it.
    packed = docs.select("text", F.xxhash64("doc_id", "text").alias("row"),
                         (F.struct("doc_id") if digest_only else F.struct(
                             *(c for c in docs.columns if c != "text"))).alias("rest"))
    alone = unique_places(map_rows(packed.select("row", "text"), PLACES, half_windows))
    joined = packed.join(alone, "row", "left").select("row", "rest", "text", "alone")
    marked = map_rows(joined, joined.drop("alone").schema.add("runs", ArrayType(IntegerType())), extendable)
    if digest_only:
        words, done = split_words(F.col("text")), F.size("runs") == 0
        marked = marked.select("row", "rest", "runs", F.when(~done, F.col("text")).alias("text"),
                               F.size(words).cast("long").alias("n_words"),
                               F.when(done, F.sha2(F.array_join(words, " ").cast("binary"), 256)).alias("sha256"))
    marked.write.mode("overwrite").parquet(folder)
    stored = spark.read.parquet(folder)
    pending, settled = stored.where(F.size("runs") > 0), stored.where(F.size("runs") == 0)
    again = unique_places(map_rows(pending.select("row", "text", "runs"), PLACES, full_windows))
    joined = pending.join(again, "row", "left")
    schema = pending.drop("text", "runs").schema.add("text", "string").add("n_removed", "long")
    cut = map_rows(joined.select(*pending.columns, "alone"), schema, without_repeats)
    if digest_only:
        left = F.array_join(split_words(F.col("text")), " ")
        digest = F.coalesce("sha256", F.sha2(left.cast("binary"), 256)).alias("kept_sha256")
        both = cut.unionByName(settled.drop("runs").withColumn("n_removed", F.lit(0).cast("long")))
        return both.select("rest.doc_id", "n_words", "n_removed", digest)
    untouched = settled.select("rest", "text", F.lit(0).cast("long").alias("n_removed"))
    both = cut.select("rest", "text", "n_removed").unionByName(untouched)
    return both.select(*("text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns),
                       F.col("n_removed").alias(free_name(docs, "_removed")))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document without passages of 35 words that occur elsewhere, too."""
    return cut_repeats(read_documents(spark, tables_dir), digest_only=True)
