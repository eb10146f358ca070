"""Packing token sequences by bin completion.

Only lengths matter to a packing, and there are at most ``SEQUENCE_TOKENS`` of
them.  So Spark counts pieces by length, the driver completes sequences on that
bounded table, and tasks look up the place of every piece by its rank among the
pieces of its length.

A sequence is completed around the largest piece left.  Its fillings are the
branches of a search, those that waste least first.  A filling is dominated, and
left out, if another piece fits or could take the place of one or two shorter ones.  A
branch is cut when the room wasted on it already costs as many sequences as the
best packing found.  The search ends when no packing can be better, or after
``BRANCHES`` sequences more.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.config import run_folder, ship_by_value
from barforge.llm.columns import read_documents
from barforge.llm.word_encoding import END_ID, slices, tokenizer_path, word_table

SEQUENCE_TOKENS = 4096
BRANCHES = 2000         # fillings tried for a better packing once there is one
RANK_SALTS = 64         # parts in which the pieces of one length are ranked

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encoded documents, each closed by ``END_ID``, as pieces of at most ``size`` tokens.

    Only longer documents are cut.  A null or empty text is the end id alone.
    """
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end, width = word_table(tokenizer), np.array([END_ID], "<u4").tobytes(), 4 * size
        for batch in slices(batches):
            rows = [(doc, at // width, at // 4, len(ids[at:at + width]) // 4, ids[at:at + width])
                    for doc, text in zip(batch.column("doc_id").to_pylist(),
                                         batch.column("text").to_pylist(), strict=True)
                    for ids in [table.encode(text) + end] for at in range(0, len(ids), width)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class Run(NamedTuple):
    """Pieces of one length, by rank, that lie side by side in like sequences."""

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def fillings(counts: dict[int, int], room: int) -> Iterator[list[tuple[int, int]]]:
    """Undominated choices of pieces (length, copies) for ``room``: the fullest first, then those with the longest pieces.

    Bit n of ``sums[k]`` tells whether pieces of the k shortest lengths can fill exactly n tokens.
    """
    lengths = sorted(x for x, n in counts.items() if n and x <= room)
    sums, within = [1], (2 << room) - 1
    for size in lengths:
        reached, left, step = sums[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            reached |= reached << step * size & within
            left, step = left - step, 2 * step
        sums.append(reached)

    def choices(filled: int) -> Iterator[list[tuple[int, int]]]:
        ways = [(len(lengths), filled, [])]
        while ways:
            k, left, chosen = ways.pop()
            while left and lengths[k - 1] > left:
                k -= 1
            if not left:
                yield chosen
            else:
                size = lengths[k - 1]
                ways += [(k - 1, left - n * size, [*chosen, (size, n)] if n else chosen)
                         for n in range(min(counts[size], left // size) + 1) if sums[k - 1] >> left - n * size & 1]

    def dominated(chosen: list[tuple[int, int]], spare: int) -> bool:
        held = dict(chosen)
        parts = [x for x, n in chosen for _ in range(min(n, 2))]
        pairs = {a + b for i, a in enumerate(parts) for b in parts[i + 1:]}
        return any(held.get(x, 0) < counts[x] for low, least in [(0, 1), *((x, x + 1) for x in held), *((x, x) for x in pairs)]
                   for x in lengths[bisect.bisect_left(lengths, least):bisect.bisect_right(lengths, low + spare)])

    reachable = sums[-1]
    while reachable:
        filled = reachable.bit_length() - 1
        reachable ^= 1 << filled
        yield from (c for c in choices(filled) if not dominated(c, room - filled))


def branches(counts: dict[int, int], size: int) -> Iterator[tuple[dict[int, int], int]]:
    """Sequences around the largest piece left, and how many of each to make: all that the counts allow, or fewer."""
    largest = max(counts)
    others = counts | {largest: counts[largest] - 1}
    for filling in fillings(others, size - largest):
        pattern = {largest: 1}
        for length, copies in filling:
            pattern[length] = pattern.get(length, 0) + copies
        times = min(counts[x] // n for x, n in pattern.items())
        while times:
            yield pattern, times
            times //= 2


def fewest_bins(histogram: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Sequences (length: copies) and how many there are of each, by branch and bound."""
    counts = {k: n for k, n in histogram.items() if n}
    total = sum(k * n for k, n in counts.items())
    # Pieces of over half a sequence need one each.
    least = max(-(-total // size), sum(n for k, n in counts.items() if 2 * k > size))
    best, fewest, tried = [], None, 0
    path, wasted, used = [], 0, 0
    # Only the last node keeps its branches, with their table of sums; of the others, the number taken is known.
    taken, node = [0] if counts else [], branches(dict(counts), size)
    while taken and fewest != least and tried < BRANCHES:
        found = next(node, None)
        if found:
            pattern, times = found
            taken[-1] += 1
            tried += fewest is not None
            spare = size - sum(x * n for x, n in pattern.items())
            if fewest is not None and -(-(total + wasted + times * spare) // size) >= fewest:
                if -(-(total + wasted + spare) // size) < fewest:
                    continue
                found = None        # all other fillings waste as much
        if found:
            path.append((pattern, times, spare))
            wasted, used = wasted + times * spare, used + times
            for length, copies in pattern.items():
                counts[length] -= times * copies
                if not counts[length]:
                    del counts[length]
            if counts:
                taken.append(0)
                node = branches(dict(counts), size)
                continue
            best, fewest = [(p, t) for p, t, _ in path], used
        else:
            taken.pop()
        if path:
            pattern, times, spare = path.pop()
            wasted, used = wasted - times * spare, used - times
            for length, copies in pattern.items():
                counts[length] = counts.get(length, 0) + times * copies
        if not found and taken:
            node = itertools.islice(branches(dict(counts), size), taken[-1], None)
    return best


def complete_bins(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Where the pieces of every length go, given how many there are of each.

    Every filling is first used as often as the counts allow, which uses up a
    length; the work depends on the number of lengths, not of pieces.
    """
    given, runs, sequence = dict.fromkeys(histogram, 0), [], 0
    for pattern, times in fewest_bins(histogram, size):
        offset = 0
        for length, copies in pattern.items():
            runs.append(Run(length, given[length], sequence, copies, offset))
            given[length] += times * copies
            offset += length * copies
        sequence += times
    return runs


def ranked(pieces: DataFrame) -> DataFrame:
    """``rank`` (from 0) of every piece among those of its length.

    Ranks are counted in ``RANK_SALTS`` parts per length, so that a length
    which a third of all pieces share is still dealt to many tasks.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SALTS)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
               .select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    return (salted.withColumn("rank", F.row_number().over(within) - 1)
            .join(offsets, ["length", "salt"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("salt", "before"))


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``sequence_id`` and ``offset`` of every piece (``doc_id, piece, start, length, ids_crc32``).

    Offsets are gapless from 0 within a sequence.  ``pieces`` is read three
    times and should be a stored table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(complete_bins(histogram, size)), np.int64).reshape(-1, 5)
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            found = runs[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            nth, offset = rank - found[:, 1], found[:, 4]
            placed = (found[:, 2] + nth // found[:, 3], offset + nth % found[:, 3] * length)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, placed)],
                                             [*names, "sequence_id", "offset"])

    return ranked(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every row of ``docs`` with its place in the packed sequences.

    Documents need distinct ids, or else equal ones are told apart only by
    their place; a null ``doc_id`` is kept.  No documents give no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "pieces")
    (cut_pieces(docs, tokenizer, size).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
     .write.mode("overwrite").parquet(folder))
    return place(spark.read.parquet(folder), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into sequences of at most 4,096 tokens."""
    return pack(read_documents(spark, tables_dir), tokenizer_path())
