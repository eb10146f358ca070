"""Removal of repeated byte strings by merging Burrows-Wheeler transforms.

Every text is cut into cells: runs of windows that share a seed, the 16 bytes in
them with the least hash.  Equal windows have equal seeds, so only cells whose
seed stands in several texts can hold repeated strings.  Of these, equal cells are
settled by their hashes: the document with the least id keeps the text.  Only where
a seed has different cells does their text meet in a task.  It makes the
Burrows-Wheeler transform of each of its shards of cells and merges them by refining
their interleave, ``STEP`` bytes deeper a round: suffixes are not sorted again, and
the places where neighbours part give the common prefixes.  After ``WINDOW`` bytes,
rows that never parted are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import run_folder, ship_by_value
from barforge.llm.columns import read_documents
from barforge.llm.window_hashes import map_rows, mix

WINDOW = 50             # bytes
SEED = 16               # bytes of a seed; every window has one
REACH = (WINDOW - SEED) // 2    # bytes before or after its seed that every window has
STEP = 10               # bytes that a round of merging adds to the common prefixes; divides WINDOW
SHARD_BYTES = 500_000   # text in one shard of a merge; a seed with more is settled window by window
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def seed_hashes(text: bytes) -> np.ndarray:
    """Hashes of all strings of ``SEED`` bytes in a text that has at least one."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    return mix(words[:-8], words[8:])


def window_at(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the windows that start at ``at``, from those of all seeds."""
    return mix(mix(hashes[at], hashes[at + SEED]), mix(hashes[at + 2 * SEED], hashes[at + WINDOW - SEED]))


def cut_cells(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all seeds; then for every cell its seed, first window and number of windows."""
    if len(text) < WINDOW:
        return (*[np.empty(0, np.uint64)] * 2, *[np.empty(0, np.int64)] * 2)
    hashes, most = seed_hashes(text), WINDOW - SEED + 1
    least = slide(hashes, most)
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    n = np.diff(np.append(start, len(least)))
    if n.max() > most:      # periodic text
        parts = -(-n // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + most * nth
        n = np.diff(np.append(start, len(least)))
    return hashes, least[start], start, n


def texts(batch: pa.RecordBatch) -> list[bytes]:
    return [(t or "").encode() for t in batch.column("text").to_pylist()]


def list_seeds(batch: pa.RecordBatch) -> list:
    """``seed, row, nth`` for the distinct seeds of every text; ``nth`` counts its cells."""
    found = [np.unique(cut_cells(text)[1], return_index=True) for text in texts(batch)]
    rows = np.repeat(batch.column("row").to_numpy(), [len(v) for v, _ in found])
    return [np.concatenate([v for v, _ in found]).view(np.int64), rows, np.concatenate([k for _, k in found])]


def parts(column: pa.ListArray) -> Iterator[pa.Array]:
    """The list in every row of ``column``; null is an empty one."""
    values, end = column.flatten(), 0
    for size in column.value_lengths().fill_null(0).to_pylist():
        yield values[end:end + size]
        end += size


def keep_shared(batch: pa.RecordBatch) -> list:
    """The batch with ``seed, hash, start, n`` of all cells whose seed other texts have, in place of ``alone``."""
    cells = []
    for text, alone in zip(texts(batch), parts(batch.column("alone")), strict=True):
        hashes, seed, start, n = cut_cells(text)
        shared = np.ones(len(seed), bool)
        if len(alone):
            shared = ~np.isin(seed, seed[alone.to_numpy()])
        seed, start, n = seed[shared], start[shared], n[shared]
        whole = seed
        if len(n):
            first, last = np.split(window_at(hashes, np.concatenate([start, start + n - 1])), 2)
            whole = mix(mix(first, last), n.astype(np.uint64))
        cells.append((seed.view(np.int64), whole.view(np.int64), start.astype(np.int32), n.astype(np.int32)))
    ends = np.cumsum([0, *(len(c[0]) for c in cells)], dtype=np.int32)
    return [*(batch.column(c) for c in ("row", "doc_id", "text")),
            *(pa.ListArray.from_arrays(ends, np.concatenate(c)) for c in zip(*cells, strict=True))]


def stable_order(ranks: np.ndarray) -> np.ndarray:
    """Places in order of their ranks, equal ones as they stand."""
    return (np.sort(ranks << np.uint64(32) | np.arange(len(ranks), dtype=np.uint64)) & np.uint64(2**32 - 1)).view(np.int64)


def symbols(joined: bytes) -> np.ndarray:
    """Ranks of the strings of ``STEP`` bytes at all places of a cyclic text."""
    words = np.ndarray((len(joined) + STEP - 8,), "<u8", joined + (joined * STEP)[:STEP], strides=(1,))
    words = mix(words[:len(joined)], words[STEP - 8:])
    order = np.argsort(words)
    ranks = np.empty(len(words), np.uint64)
    ranks[order] = np.concatenate([[0], np.cumsum(words[order[1:]] != words[order[:-1]])])
    return ranks


def transform(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a cyclic text in order of their first ``WINDOW`` bytes, and the symbols before them."""
    order = np.arange(len(ranks))
    for _ in range(WINDOW // STEP):
        order = (order - STEP) % len(ranks)
        order = order[stable_order(ranks[order])]
    return order, ranks[(order - STEP) % len(ranks)]


def merged_blocks(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the shards in merged order, and the number of the block of equal windows each is in."""
    orders, transforms = zip(*map(transform, shards), strict=True)
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    block = np.zeros(len(source), np.int32)
    before = np.empty(len(source), np.uint64)
    for _ in range(WINDOW // STEP):
        for k, own in enumerate(transforms):
            before[source == k] = own
        order = stable_order(before)
        source, symbol, block = source[order], before[order], block[order]
        parted = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([[0], np.cumsum(parted, dtype=np.int32)])
    suffix, offset = np.empty(len(source), np.int64), 0
    for k, own in enumerate(orders):
        suffix[source == k] = own + offset
        offset += len(own)
    return suffix, block


def first_seen(cells: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that no cell of a lesser document has: number of the cell, first window, number of windows."""
    sizes = np.array([len(c) for c in cells])
    ends, joined = np.cumsum(sizes), b"".join(cells)
    half, ranks = ends[np.searchsorted(ends, ends[-1] // 2)], symbols(joined)
    suffix, block = merged_blocks([s for s in (ranks[:half], ranks[half:]) if len(s)])
    whole = np.zeros(len(joined) + 1, np.int8)     # where windows start that end in the same cell
    whole[ends - sizes] += 1
    whole[ends - WINDOW + 1] -= 1
    whole = np.cumsum(whole[:-1], dtype=np.int8) > 0
    held = whole[suffix]
    suffix, block = suffix[held], block[held]
    owner = np.repeat(docs, sizes)[suffix]
    parted = np.concatenate([[True], block[1:] != block[:-1]])
    least = np.minimum.reduceat(owner, np.flatnonzero(parted))
    first = np.zeros(len(joined) + 2, np.int8)
    first[suffix + 1] = owner == least[np.cumsum(parted) - 1]
    edges = np.flatnonzero(np.diff(first))
    cell = np.searchsorted(ends, edges[::2], side="right")
    return cell, edges[::2] - (ends - sizes)[cell], edges[1::2] - edges[::2]


def related(seeds: np.ndarray, cells: list[bytes]) -> np.ndarray:
    """Which cells may have a window in common with another one.

    ``REACH`` bytes before or after its seed also lie in a window, so two cells with
    an equal window have one of these sides in common, too.
    """
    sizes = np.array([len(c) for c in cells])
    ends, hashes = np.cumsum(sizes), seed_hashes(b"".join(cells))
    at = np.flatnonzero(hashes == np.repeat(seeds.view(np.uint64), sizes)[:len(hashes)])
    cell = np.searchsorted(ends, at, side="right")
    place = at - (ends - sizes)[cell]
    before, after = place >= REACH, place + SEED + REACH <= sizes[cell]
    inside = place + SEED <= sizes[cell]
    sides = np.concatenate([mix(hashes[at[before] - REACH], hashes[at[before]]),
                            mix(hashes[at[after]], hashes[at[after] + REACH])])
    order = np.argsort(sides)
    equal = np.flatnonzero(sides[order[1:]] == sides[order[:-1]])
    may = np.ones(len(cells), bool)
    may[cell[inside]] = False       # a cell without its seed is a lone window, and is left in
    may[np.concatenate([cell[before], cell[after]])[order[np.concatenate([equal, equal + 1])]]] = True
    return may


def merge_cells(cells: DataFrame) -> DataFrame:
    """``row, start, n``: runs of windows that occur first in a row, from ``seed, cell, doc_id, row, start``."""
    ship_by_value()

    def answer(held: list[tuple]) -> pa.RecordBatch:
        seeds, text, docs, rows, starts = zip(*held, strict=True)
        may = related(np.array(seeds, np.int64), text)
        near, far = np.flatnonzero(may), np.flatnonzero(~may)
        cell, start, n = far, np.zeros(len(far), np.int64), np.array([len(text[k]) - WINDOW + 1 for k in far], np.int64)
        if len(near):
            found = first_seen([text[k] for k in near], np.array(docs, np.int64)[near])
            cell, start, n = map(np.concatenate, zip((cell, start, n), (near[found[0]], *found[1:]), strict=True))
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(rows, np.int64)[cell]), pa.array((np.array(starts)[cell] + start).astype(np.int32)),
            pa.array(n.astype(np.int32))], ["row", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= 2 * SHARD_BYTES and row[0] != held[-1][0]:
                    yield answer(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield answer(held)

    return (cells.select("seed", "cell", "doc_id", "row", "start").repartition("seed")
            .sortWithinPartitions("seed").mapInArrow(run, "row long, start int, n int"))


def fetch_text(marked: DataFrame, asked: DataFrame) -> DataFrame:
    """``seed, cell, doc_id, row, start``: the text of the ``cells`` that are ``asked`` for in each row.

    Where a seed has more text than a shard, each window is a cell of its own.
    """
    def piece(seed, start, size):
        return F.struct(seed.alias("seed"), F.substring(F.col("text").cast("binary"), start + 1, size).alias("cell"),
                        start.alias("start"))

    def pieces(c):
        windows = F.transform(F.sequence(c.start, c.start + c.n - 1), lambda at: piece(
            F.xxhash64(F.substring(F.col("text").cast("binary"), at + 1, F.lit(WINDOW))), at, F.lit(WINDOW)))
        return F.when(c.size > SHARD_BYTES, windows).otherwise(F.array(piece(c.seed, c.start, c.n + WINDOW - 1)))

    return marked.select("row", "doc_id", "text").join(asked, "row").select(
        F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), "row", F.inline(F.flatten(F.transform("cells", pieces))))


def covered(start: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the runs."""
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(start + n, minlength=size + 1))[:size] > 0


def drop_repeats(batch: pa.RecordBatch) -> list:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` of texts with shared cells, and the runs ``seen`` first in them."""
    out = []
    for text, start, n, seen in zip(texts(batch), *(parts(batch.column(c)) for c in ("start", "n", "seen")), strict=True):
        if not len(start):
            out.append((text, len(text), 0, 0))
            continue
        gone = covered(start.to_numpy(), n.to_numpy(), len(text))
        if len(seen):
            own = covered(seen.field("start").to_numpy(), seen.field("n").to_numpy(), len(text))
            gone &= ~own
            if gone.any():      # a window seen first here may stand here again
                hashes, at = seed_hashes(text), np.flatnonzero(gone)
                gone[at[np.isin(window_at(hashes, at), window_at(hashes, np.flatnonzero(own)))]] = False
        at = np.flatnonzero(gone)
        gone = covered(at, np.full(len(at), WINDOW), len(text))
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out.append((kept, len(text), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
    return [batch.column("doc_id"), *([r[k] for r in out] for k in range(4))]


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again; the shuffle files behind it are deleted."""
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.parquet(path)


def discard(spark: SparkSession, folder: str, *names: str) -> None:
    """Free the disk of tables that :func:`stored` wrote to ``folder`` and nothing reads any more."""
    for name in names:
        spark.createDataFrame([], "done int").write.mode("overwrite").parquet(f"{folder}/{name}")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` of every row of ``docs``.

    ``kept`` (binary) is the UTF-8 text without the bytes of strings of
    ``WINDOW`` bytes that also start in a document with a lesser ``doc_id``.
    Null texts are empty; null ids are less than all others.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "suffixes")
    named = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    listed = map_rows(named.select("row", "text"), "seed long, row long, nth int", list_seeds)
    once = listed.groupBy("seed").agg(F.count("*").alias("k"), F.min("row").alias("row"), F.min("nth").alias("nth"))
    alone = stored(once.where("k = 1").groupBy("row").agg(F.collect_list("nth").alias("alone")), f"{folder}/alone")
    marked = stored(map_rows(named.join(alone, "row", "left").select("row", "doc_id", "text", "alone"),
                             "row long, doc_id long, text string, seed array<long>, hash array<long>, start array<int>, "
                             "n array<int>", keep_shared), f"{folder}/marked")
    discard(spark, folder, "alone")
    shared = marked.select("doc_id", "row", F.inline(F.arrays_zip("seed", "hash", "start", "n")))
    cells = stored(shared.groupBy("seed", "hash").agg(F.min(F.struct("doc_id", "row", "start", "n")).alias("at"))
                   .select("seed", "at.row", "at.start", "at.n"), f"{folder}/cells")
    seeds = stored(cells.groupBy("seed").agg(F.count("*").alias("k"), F.sum(F.col("n") + WINDOW - 1).alias("size"),
                                             *(F.min(c).alias(c) for c in ("row", "start", "n"))), f"{folder}/seeds")
    asked = stored(cells.join(seeds.where("k > 1").select("seed", "size"), "seed").groupBy("row").agg(
        F.collect_list(F.struct("seed", "size", "start", "n")).alias("cells")), f"{folder}/asked")
    discard(spark, folder, "cells")
    pieces = stored(fetch_text(marked, asked), f"{folder}/pieces")
    discard(spark, folder, "asked")
    # Equal cells are one, of the least document, so a merge never holds much more than a shard.
    pieces = pieces.groupBy("seed", "cell").agg(F.min(F.struct("doc_id", "row", "start")).alias("at")).select(
        "seed", "cell", "at.*")
    seen = stored(seeds.where("k = 1").select("row", "start", "n").unionByName(merge_cells(pieces)), f"{folder}/seen")
    discard(spark, folder, "seeds", "pieces")
    seen = seen.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("seen"))
    result = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return map_rows(marked.join(seen, "row", "left").select("doc_id", "text", "start", "n", "seen"), result, drop_repeats)


def document_suffixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document without 50-byte strings of earlier ones."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
