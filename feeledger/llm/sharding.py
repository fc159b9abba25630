"""Even and stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming the first free slot of theirs. So each
shard gets an equal part of the slots, and adding or removing a shard moves few
of the others. A row's key picks a slot in constant time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.texts import quoted
from feeledger.sources.tables import read_table

# Slots of the table: a prime, about a thousand times the usual number of shards.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the owning shard for each slot.

    The table's size is fixed, so this small loop does not grow with the rows.
    """
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct names, one at least and no more than there are slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every preference order is a permutation")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while True:
        for shard, order in enumerate(orders):
            slot, step = order
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot], order[0] = shard, (slot + step) % slots
            free -= 1
            if not free:
                return table


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def assign_shards(rows: DataFrame, keys: list[str], shards: list[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Return ``row`` (all columns), ``slot`` and ``shard`` for each row.

    The table has ``slots`` rows whatever the input, so it is broadcast and the
    rows are not shuffled. Rows with equal keys share a shard; a null key is a
    key like any other. Nothing is dropped; an empty table gives no rows.
    """
    spark = rows.sparkSession
    names = F.array(*[F.lit(s) for s in shards])
    table = spark.range(1).select(F.posexplode(F.split(F.lit(",".join(map(str, fill_table(list(shards), slots)))), ","))
                                  .alias("slot", "owner")) \
        .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    placed = rows.select(F.struct(*[quoted(c) for c in rows.columns]).alias("row"),
                         slot_of(*[quoted(k) for k in keys], slots=slots).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row", "slot", "shard")


def run_assign_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document, by its id."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id")
    return assign_shards(docs, ["doc_id"]).select("row.doc_id", "slot", "shard")
