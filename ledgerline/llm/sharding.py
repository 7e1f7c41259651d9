"""Put records into weighted shards by rendezvous hashing.

Every shard draws a number for every key, from a hash of both; the shard with the best draw gets the record.
Nothing but the key and the shards decides, so a record is found again without any table. A further shard
takes only the records for which it draws best: the others stay where they are. A shard of weight 2 gets
twice the records of one of weight 1.

Records with the same key share a shard; so do all records with a null key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Blocks into which each shard is cut for numbering its records, so that no task sorts a whole shard.
BLOCKS = 256


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number, from 0, of the shard that ``key`` belongs to; one positive weight per shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def draw(shard: int, weight: float) -> Column:
        # 53 bits of the hash as a number between 0 and 1, both excluded; the wait is exponential with that weight.
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(chance) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(s, w) for s, w in enumerate(weights)]))["shard"]


def with_slots(records: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the records of each shard from 0 without gaps, in an order that only the keys decide.

    Each shard is cut into blocks by a hash of the key. One pass counts the blocks, which gives each its
    first number; then the records are numbered within their blocks. The table of first numbers has at most
    ``BLOCKS`` rows a shard and is sent to every task.
    """
    cut = records.withColumn("_block", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(BLOCKS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(shard, "_block").count().select(shard, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(shard, "_block").orderBy(key)
    numbered = cut.join(F.broadcast(starts), [shard, "_block"]).withColumn(slot, F.col("_start") + F.row_number().over(within) - 1)
    return numbered.drop("_block", "_start")
