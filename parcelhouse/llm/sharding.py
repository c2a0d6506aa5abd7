"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots.  A small versioned table maps each slot
to a shard; it is built from the bytes per slot and edited, never rebuilt, when shards
are rebalanced or added, so that only the edited slots move.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch
from parcelhouse.sources.tables import read_input

SLOTS = 8192
SHARDS = 24
RECORD_OVERHEAD = 8
TOLERANCE = 0.0005


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) and a fixed overhead per record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def record_slot(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record.

    The text takes part in the hash, so that rows with one hot or null key spread out.
    """
    return F.pmod(F.xxhash64(key, text), F.lit(slots)).cast("int")


def place_slots(loads: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None) -> dict[int, int]:
    """Map every slot of ``loads`` (bytes per slot) to one of ``shards`` shards.

    Slots that ``current`` places stay there; new ones go, largest first, to the lightest
    shard, or of equally light ones to that with the fewest slots.  Then single slots move from the heaviest shard to the lightest one for as
    long as a move narrows the gap between the two.
    """
    placed = {s: d for s, d in (current or {}).items() if s in loads and d < shards}
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard][slot] = loads[slot]
    queue = [(sum(h.values()), len(h), shard) for shard, h in enumerate(held)]
    heapq.heapify(queue)
    for slot in sorted(loads.keys() - placed.keys(), key=lambda s: (-loads[s], s)):
        total, count, shard = heapq.heappop(queue)
        held[shard][slot] = loads[slot]
        # Empty slots weigh a little, so that records still to come find them spread out.
        heapq.heappush(queue, (total + max(loads[slot], 1), count + 1, shard))
    totals = [sum(h.values()) for h in held]
    while True:
        high, low = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[high] - totals[low]
        if gap * shards <= TOLERANCE * sum(totals):
            return {s: shard for shard, h in enumerate(held) for s in h}
        slot = min((s for s, b in held[high].items() if 0 < b < gap), key=lambda s: (abs(2 * loads[s] - gap), s), default=None)
        if slot is None:
            return {s: shard for shard, h in enumerate(held) for s in h}
        held[low][slot] = held[high].pop(slot)
        totals[high] -= loads[slot]
        totals[low] += loads[slot]


class SlotMap:
    """The slot-to-shard map, kept as a Parquet table with a row per version and slot.

    Every slot is mapped, also those that no record has met yet.  A map that is opened again
    goes on from its latest version.
    """

    SCHEMA = "version int, slot int, shard int, rows long, bytes long, first_row long"

    def __init__(self, spark: SparkSession, path: str, slots: int = SLOTS):
        self.spark, self.path, self.slots = spark, path, slots
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        stored = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
        self.version = stored and self._rows().agg(F.max("version")).first()[0] or 0

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def read(self, version: int | None = None) -> DataFrame:
        """One version of the map, by default the latest."""
        return self._rows().where(F.col("version") == (version or self.version)).drop("version")

    def rebalance(self, records: DataFrame, shards: int = SHARDS) -> DataFrame:
        """Measure ``records`` (columns slot, size) and store the next version of the map.

        Slots stay where the last version has them, unless moving them evens out the shards.
        The driver holds one row per slot, whatever the number of records.
        """
        measured = {r.slot: r for r in records.groupBy("slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()}
        current = {r.slot: r.shard for r in self.read().collect()} if self.version else None
        placed = place_slots({s: measured[s].bytes if s in measured else 0 for s in range(self.slots)}, shards, current)
        self.version += 1
        ends, out = [0] * shards, []
        for slot, shard in sorted(placed.items()):
            rows, size = (measured[slot].rows, measured[slot].bytes) if slot in measured else (0, 0)
            out.append((self.version, slot, shard, rows, size, ends[shard]))
            ends[shard] += rows
        self.spark.createDataFrame(out, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return self.read()


def shard_records(docs: DataFrame, slot_map: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the column ``shard``, which replaces a column of that name.

    The map has one row per slot, so it is broadcast and no document is shuffled.
    """
    docs = docs.drop("shard")
    rows = docs.select(F.struct("*").alias("row"), record_slot(docs[key], docs[text]).alias("slot"))
    return rows.join(F.broadcast(slot_map.select("slot", "shard")), "slot").select("row.*", "shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near equal bytes.

    ``slot`` numbers the rows of a shard from 0 without gaps: the rows before a virtual
    slot come from the map, and rows are numbered inside each virtual slot, so no task
    sorts a whole shard.  Null texts count as 0 bytes and have the checksum of "".
    """
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text")
    records = docs.select(
        "doc_id",
        record_size(docs.text).alias("size"),
        F.crc32(F.coalesce(docs.text, F.lit("")).cast("binary")).alias("text_crc32"),
        record_slot(docs.doc_id, docs.text).alias("slot"),
    )
    scratch = Scratch(spark, "shards")
    records = scratch.keep(records, "records")
    slot_map = SlotMap(spark, scratch.path("slot_map")).rebalance(records)
    inside = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("position", F.row_number().over(inside))
        .join(F.broadcast(slot_map.select("slot", "shard", "first_row")), "slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first_row") + F.col("position") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            F.col("slot").alias("virtual_slot"),
        )
    )
