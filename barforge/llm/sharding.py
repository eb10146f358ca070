"""Sharding through fixed virtual slots.

Every record is hashed into one of ``SLOTS`` virtual slots, for good.  Only the
slots, a fixed number however large the table, are assigned to shards: by a
versioned map that is stored as a table and edited when shards are added or
drift apart.  An edit moves as few bytes as it must.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.config import run_folder
from barforge.llm.columns import read_documents

SLOTS = 8192
SHARDS = 24
ROW_BYTES = 8           # counted for every record besides its text
TOLERANCE = 0.0005      # drift from the mean, as a share of it, that an edit leaves alone

MAP = "version int, virtual_slot int, shard int"


def slotted(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row; a null text counts as empty."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    slot = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int")
    return sized.withColumn("virtual_slot", slot)


def rebalance(slot_bytes: dict[int, int], shard_of: dict[int, int], shards: int) -> dict[int, int]:
    """An edited slot-to-shard map for ``shards`` shards of nearly equal bytes.

    Slots keep their shard unless it is gone or over its share.  Those that
    must move go, largest first, to the shard with the fewest bytes; then slots
    of the fullest and the emptiest shard are exchanged while that evens them.
    """
    held: list[list[int]] = [[] for _ in range(shards)]
    load, loose = [0] * shards, []
    share = sum(slot_bytes.values()) / shards
    for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
        shard = shard_of.get(slot, shards)
        if shard < shards and load[shard] + slot_bytes[slot] <= share * (1 + TOLERANCE):
            held[shard].append(slot)
            load[shard] += slot_bytes[slot]
        else:
            loose.append(slot)
    emptiest = [(n, k) for k, n in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in loose:
        _, shard = heapq.heappop(emptiest)
        held[shard].append(slot)
        load[shard] += slot_bytes[slot]
        heapq.heappush(emptiest, (load[shard], shard))
    for _ in range(8 * shards):
        low, high = min(range(shards), key=load.__getitem__), max(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        if gap <= TOLERANCE * share:
            break
        move = closest_exchange([(slot_bytes[s], s) for s in held[high]],
                                [(slot_bytes[s], s) for s in held[low]], gap / 2)
        if move is None:
            break
        give, take = move
        for slot, a, b in ((give, high, low), (take, low, high)):
            if slot is not None:
                held[a].remove(slot)
                held[b].append(slot)
                load[a] -= slot_bytes[slot]
                load[b] += slot_bytes[slot]
    return {slot: shard for shard, slots in enumerate(held) for slot in slots}


def closest_exchange(high: list[tuple[int, int]], low: list[tuple[int, int]],
                     wanted: float) -> tuple[int, int | None] | None:
    """The slot to give and the slot (or none) to take back that move nearly ``wanted`` bytes."""
    low = sorted([(0, None), *low], key=lambda x: x[0])
    best, move, k = wanted, None, 0
    for size, slot in sorted(high):
        while k + 1 < len(low) and low[k + 1][0] <= size - wanted:
            k += 1
        for other, back in low[k:k + 2]:
            if (off := abs(size - other - wanted)) < best:
                best, move = off, (slot, back)
    return move


def next_map(spark: SparkSession, slot_bytes: dict[int, int], shards: int,
             previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map, edited from ``previous`` where there is one."""
    old = {} if previous is None else {r.virtual_slot: (r.version, r.shard) for r in previous.collect()}
    version = max((v for v, _ in old.values()), default=0) + 1
    every = {slot: slot_bytes.get(slot, 0) for slot in range(SLOTS)}
    edited = rebalance(every, {slot: shard for slot, (_, shard) in old.items()}, shards)
    return spark.createDataFrame([(version, slot, shard) for slot, shard in sorted(edited.items())], MAP)


def bytes_by_slot(records: DataFrame) -> dict[int, int]:
    """Bytes in every slot that has records; ``SLOTS`` numbers at most."""
    return {r.virtual_slot: r.bytes for r in
            records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Slotted records with their ``shard`` and their place in it (``slot``, gapless from 0).

    Places are counted within virtual slots and shifted by what the shard's
    earlier slots hold, so no task numbers a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "virtual_slot")      # SLOTS rows at most
            .withColumn("slot", (F.col("before") + F.col("place")).cast("long"))
            .drop("before", "place"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents in ``SHARDS`` shards of nearly equal bytes, with their place in each."""
    folder = run_folder(spark, "shards")
    slotted(read_documents(spark, tables_dir)).write.mode("overwrite").parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    next_map(spark, bytes_by_slot(records), SHARDS).write.mode("overwrite").parquet(f"{folder}/map/version=1")
    return assign(records, spark.read.schema(MAP).parquet(f"{folder}/map/version=1")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
