"""Document fingerprints from spot signatures.

A spot is a common word; its signature is the chain of the next content words
after it.  Content words that no such chain holds, as in menus, tables, code and
languages without a list of common words, are spots themselves, so the set of
signatures stands for the whole text.  Two sets are compared by Jaccard likeness.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import ship_by_value
from barforge.llm.columns import read_documents
from barforge.llm.quality_rules import STOP_WORDS

CHAIN = 2                       # content words in a signature
MAX_WORDS = 500_000             # distinct words a task remembers the hashes of
TRIM = b".,;:!?\"'()[]|#$%&*"

SIGNED = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


class WordHashes(dict):
    """Maps a lower-case word to an odd number if it is common, else to an even one; 0 for mere punctuation."""

    common = frozenset(w.encode() for w in STOP_WORDS)

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest
        bare = word.strip(TRIM)
        found = self[word] = bare and (xxh3_64_intdigest(bare) & ~1 | (bare in self.common)) or 0
        return found


def signatures(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The ascending 32-bit spot signatures of a text.

    Every content word is in at least one of them, and a chain that comes again
    has a new one each time.
    """
    if len(hashes) > MAX_WORDS:
        hashes.clear()
    words = (text or "").lower().encode().split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    found = found[found != 0]
    common = (found & np.uint64(1)).astype(bool)
    content = np.concatenate([found[~common], np.zeros(CHAIN - 1, np.uint64)])
    size = len(content) - CHAIN + 1
    if size <= 0:
        return np.empty(0, np.uint32)
    spots = np.zeros(size + CHAIN, bool)
    spots[np.cumsum(~common)[common]] = True
    held = spots.copy()
    for k in range(1, CHAIN):
        held[k:] |= spots[:-k]
    after = np.flatnonzero((spots | ~held)[:size])
    chain = np.zeros(len(after), np.uint64)
    for k in range(CHAIN):
        chain = (chain ^ content[after + k]) * np.uint64(0x9E3779B97F4A7C15)
        chain ^= chain >> np.uint64(31)
    chain.sort()
    nth = np.arange(len(chain)) - np.searchsorted(chain, chain)
    chain += nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((chain >> np.uint64(16)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two ascending sets; 0 if their lengths show that it is below ``at_least``."""
    short, long = sorted((len(a), len(b)))
    if short < at_least * long:
        return 0.0
    if not long:
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (short + long - common)


def fingerprint(signed: np.ndarray) -> str:
    """A set of signatures as text."""
    return b64encode(signed.astype("<u4").tobytes()).decode()


def from_fingerprint(text: str) -> np.ndarray:
    return np.frombuffer(b64decode(text), "<u4")


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ids, each closed by the document that follows it.

    Adds ``range`` and ``follows``; the first document of all follows the last.
    Only the bounds of the ranges, one per shuffle partition, come to the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)))
    at = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b < F.col("doc_id")))
    dealt = docs.withColumn("range", F.coalesce(F.when(F.col("doc_id").isNull(), 0).otherwise(at), F.lit(0)))
    firsts = sorted((r["range"], r.first) for r in
                    dealt.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    before = [firsts[k - 1][0] for k in range(len(firsts))]
    closes = spark.createDataFrame([(first, place) for (_, first), place in zip(firsts, before, strict=True)],
                                   "first long, place int")
    both = dealt.join(F.broadcast(closes), F.col("doc_id") == F.col("first"), "left")
    copies = F.array_compact(F.array(
        F.struct(F.col("range"), F.lit(False).alias("follows")),
        F.when(F.col("place").isNotNull(), F.struct(F.col("place").alias("range"), F.lit(True).alias("follows")))))
    return (both.select("doc_id", "text", F.inline(copies))
            .repartition(parts, "range").sortWithinPartitions("range", "follows", "doc_id"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near it is to that and to the next.

    The edited text has its last quarter replaced by the start of the next
    document.  Null texts are empty; an empty text is like another empty one.
    Of documents with equal ids one follows the other in any order.
    """
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, place = WordHashes(), None, None

        def row(held: tuple, text: str, signed: np.ndarray) -> tuple:
            doc, own, mine = held
            quarter = len(own) // 4
            edited = own[:len(own) - quarter] + text[:quarter]
            theirs = signatures(edited, hashes)
            return (doc, len(own), edited, fingerprint(mine), fingerprint(theirs),
                    likeness(mine, theirs), likeness(mine, signed))

        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(start, 500), []
                for doc, text, at, follows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if at != place:
                        held, place = None, at
                    text = text or ""
                    signed = signatures(text, hashes) if held or not follows else None
                    if held:
                        rows.append(row(held, text, signed))
                    held = None if follows else (doc, text, signed)
                names = [c.split()[0] for c in SIGNED.split(", ")]
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
                columns = zip(*rows, strict=True) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return in_order(docs.select(F.col("doc_id").cast("long"), "text")).select(
        "doc_id", "text", "range", "follows").mapInArrow(run, SIGNED)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all stored documents, tried on edited texts and on unrelated neighbours."""
    compared = compare_with_next(read_documents(spark, tables_dir))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")
