"""Sharding by vector bin packing.

Groups of equal texts stay together in a shard. Their bytes, tokens and rows are
summed into some thousand bundles, which are few whatever the number of
documents; each bundle, largest first, goes to the shard where the dot product of
its size with the shard's residual capacity is highest. Only a group that alone
would overfill a shard is cut.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adpulse.llm.components import write_table

#: Bundles for each shard; a group as large as a bundle's share of some is a bundle of its own.
BUNDLES = 256
LARGE = 32
#: Bytes must come out near equal, so they weigh most; tokens and rows are balanced as far as that allows.
WEIGHTS = np.array([100.0, 1.0, 1.0])


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given a row of sizes (bytes, tokens, rows) for each."""
    share = sizes / np.maximum(sizes.sum(0), 1) * shards
    residual = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-share.max(1), kind="stable"):
        # What a shard has too much of counts as no room, not as less than none.
        out[item] = int((np.maximum(residual, [-np.inf, 0, 0]) @ (WEIGHTS * share[item])).argmax())
        residual[out[item]] -= share[item]
    return out


def shard(spark: SparkSession, docs: DataFrame, shards: int = 24) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each document.

    ``size`` is the text's bytes in UTF-8 plus 8. Null and empty texts form one
    group. Slots count from 0 in each shard without a gap. Rows that repeat a
    doc_id each have a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = write_table(spark, docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        (F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("bigint").alias("tokens")), "sizes")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    full = (total["bytes"] or 0) / shards
    # At most LARGE x shards groups are so large, so they fit in any driver and any broadcast.
    large = (rows.groupBy("group").agg(*sums).where(F.col("bytes") > full / LARGE)
             .select("group", F.ceil(F.col("bytes") / F.lit(max(full, 1.0))).cast("int").alias("parts")))
    large = spark.createDataFrame([tuple(r) for r in large.collect()], "group bigint, parts int")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts"))
    bundle = F.when(F.col("parts").isNull(), F.pmod("group", F.lit(shards * BUNDLES))).otherwise(
        F.xxhash64("group", part))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("bundle", bundle)
    bundles = rows.groupBy("bundle").agg(*sums).orderBy("bundle").collect()  # bounded, as said
    places = pack(np.array([r[1:] for r in bundles], float).reshape(-1, 3), shards)
    places = spark.createDataFrame([(r["bundle"], int(p)) for r, p in zip(bundles, places)], "bundle bigint, shard int")
    # Rows are numbered in cells, and cells by a running sum over their few counts.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(BUNDLES)).cast("int")
    placed = rows.join(F.broadcast(places), "bundle").select("doc_id", "size", "text_crc32", "shard", cell.alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("within", within).join(F.broadcast(cells), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
