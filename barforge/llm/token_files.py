"""Token files: ids in document order under a canonical length-limited Huffman code.

One code, made from the counts of all ids, serves every file.  A file row is a
block of consecutive documents: their ids as one stream of bits, and the bit
offset of every ``STRIDE``-th id as a checkpoint.  Blocks are decoded on their
own, and within a block all stretches between checkpoints advance together,
one table look-up an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.config import run_folder, ship_by_value
from barforge.llm.columns import read_documents
from barforge.llm.word_encoding import END_ID, encode, tokenizer_path

MAX_BITS = 16           # longest code; enough for 65,536 different ids
IDS = "<u2"             # which 16 bits hold, too
STRIDE = 512            # ids between checkpoints
BLOCK_IDS = 1_000_000   # ids after which a block is closed; a document is never split

BLOCK = ("file int, block int, doc_ids array<long>, lengths array<long>, n_ids long, "
         "checkpoints binary, bits binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of every id: the best prefix code of at most ``max_bits`` bits.

    Package-merge: the lists of paired weights are kept per level; an id's
    length is the number of levels on which it is among the chosen ones.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    chosen = 2 * (len(used) - 1)
    for single in reversed(levels):
        n = int(single[:chosen].sum())
        lengths[used[:n]] += 1
        chosen = 2 * (chosen - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; ``lengths`` alone restore them."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    slots = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    starts = np.cumsum(slots) - slots
    codes[order] = starts >> (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    return codes


def write_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The ids' bits, most significant first, and the bit offsets of every ``STRIDE``-th id."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    total = int(ends[-1]) if len(ids) else 0
    # A code touches at most two 32-bit words; its bits are disjoint from all others', so sums join them.
    word, room = starts >> 5, 64 - (starts & 31) - size
    value = codes[ids] << room.astype(np.uint64)
    words = np.zeros((total >> 5) + 2, np.uint32)
    for part, at in ((value >> np.uint64(32), word), (value & np.uint64(0xFFFFFFFF), word + 1)):
        words += np.bincount(at, part, len(words)).astype(np.uint32)
    return words.astype(">u4").tobytes(), starts[::STRIDE].astype("<u8").tobytes()


def read_bits(bits: bytes, checkpoints: bytes, n: int, lengths: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block."""
    codes = canonical_codes(lengths)
    order = np.lexsort((codes, lengths))
    order = order[lengths[order] > 0]
    repeats = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    symbol = np.zeros(1 << MAX_BITS, np.uint32)
    symbol[:repeats.sum()] = np.repeat(order, repeats)
    step = lengths[symbol].astype(np.int64)
    raw = np.frombuffer(bits, np.uint8).astype(np.uint32)
    ahead = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
    ids = np.empty((STRIDE, len(at)), np.uint32)
    last = len(ahead) - 1
    for k in range(min(STRIDE, n)):
        window = ahead[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        ids[k] = symbol[window]
        at = at + step[window]
    return ids.T.reshape(-1)[:n]


def count_ids(encoded: DataFrame, size: int) -> np.ndarray:
    """How often every id below ``size`` occurs; tasks send one count per id."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(x or b"" for x in batch.column("ids").to_pylist()), IDS)
            counts += np.bincount(ids, minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for r in encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(
            F.sum("n").alias("n")).collect():
        counts[r.id] = r.n
    return counts


def to_blocks(encoded: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Blocks of the encoded documents in ascending ``doc_id`` order, nulls first.

    ``file`` numbers the ranges of ids in order and ``block`` the blocks within one.
    """
    codes, end = canonical_codes(lengths), np.array([END_ID], IDS).tobytes()
    ship_by_value()

    def block(file: int, number: int, docs: list[int], ids: list[bytes]) -> pa.RecordBatch:
        bits, checkpoints = write_bits(np.frombuffer(b"".join(ids), IDS), lengths, codes)
        sizes = [len(x) // 2 for x in ids]
        row = (file, number, docs, sizes, sum(sizes), checkpoints, bits)
        types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(),
                 pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)],
                                          [c.split()[0] for c in BLOCK.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number, docs, ids, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids")), strict=True):
                docs.append(doc)
                ids.append((found or b"") + end)
                held += len(ids[-1]) // 2
                if held >= BLOCK_IDS:
                    yield block(file, number, docs, ids)
                    number, docs, ids, held = number + 1, [], [], 0
        if docs:
            yield block(file, number, docs, ids)

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("ids"))
    return ordered.select("doc_id", "ids").mapInArrow(run, BLOCK)


def read_blocks(blocks: DataFrame, lengths: np.ndarray) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in stored blocks.

    ``start`` counts the ids of all documents before it.
    """
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_bits(row["bits"], row["checkpoints"], row["n_ids"], lengths).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first"]),
                     pa.array(row["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(F.broadcast(starts), ["file", "block"]).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> np.ndarray:
    """Encode ``docs`` into block files under ``folder``/blocks; returns the code lengths.

    Ids are encoded once and kept under ``folder``/ids.  Null and empty texts
    are the end id alone; null and repeated ids are documents like others.
    """
    from tokenizers import Tokenizer
    spark, size = docs.sparkSession, Tokenizer.from_file(tokenizer).get_vocab_size()
    if size > 1 << MAX_BITS:
        raise ValueError(f"{tokenizer} has over {1 << MAX_BITS} ids")
    encode(docs, tokenizer, IDS).write.mode("overwrite").parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")
    counts = count_ids(encoded, size)
    counts[END_ID] += encoded.count()
    lengths = code_lengths(counts)
    to_blocks(encoded, lengths).write.mode("overwrite").parquet(f"{folder}/blocks")
    return lengths


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document as read back from token files of the whole table."""
    folder = run_folder(spark, "tokens")
    lengths = write_token_files(read_documents(spark, tables_dir), tokenizer_path(), folder)
    return read_blocks(spark.read.parquet(f"{folder}/blocks"), lengths)
