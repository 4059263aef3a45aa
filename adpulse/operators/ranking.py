"""Row numbers within groups without putting a whole group into one task.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in a single
task, so a group that grows with the data (every ad name of a month) becomes
one ever larger task. Here the rows are range-partitioned on ``(g, k)`` so
any group may span many tasks; each task numbers its rows in order, and a
small table of per-task counts (at most one row per task and group it
touches, so no larger than tasks + groups) gives each task's offset within
its groups. The numbered rows are checkpointed once so both uses see the
same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.sources.sinks import materialize


def row_numbers(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group in ``order`` (a total order within the group)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"))
    )
    counts = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *[F.col(g).alias(f"_g_{g}") for g in groups], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = tagged["_part"] == offsets["_part"]
    for g in groups:
        cond = cond & tagged[g].eqNullSafe(offsets[f"_g_{g}"])
    joined = tagged.join(F.broadcast(offsets), cond)
    number = (F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1).cast("bigint")
    return joined.select(*[tagged[c] for c in df.columns], number.alias(name))
