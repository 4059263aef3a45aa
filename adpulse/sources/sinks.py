"""Append-only Parquet tables and the insert-only merge.

Plain Parquet has no ``MERGE`` or ``DELETE``, so the queue, ledger and outbox
are append-only: a table is a set of read-only seed folders plus one folder
this job appends to. An insert-only merge is an anti join on the key followed
by an append. The new rows are materialised (reliable checkpoint in the shared
checkpoint folder) before the append, so writing them cannot change what the
anti join saw. This assumes one writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import checkpoint_root
from adpulse.sources.tables import read_paths


@dataclass
class AppendOnlyTable:
    """Read-only seed folders plus one folder that appends go to.

    With ``partition_by`` the appended folder is partitioned on those columns,
    so reads filtered on them skip the other partitions.
    """

    spark: SparkSession
    schema: T.StructType
    path: str
    seeds: Sequence[str] = field(default_factory=tuple)
    partition_by: Sequence[str] = field(default_factory=tuple)

    def read(self) -> DataFrame:
        cols = self.schema.fieldNames()
        if not self.partition_by:
            return read_paths(self.spark, self.schema, [*self.seeds, self.path]).select(*cols)
        seeds = read_paths(self.spark, self.schema, list(self.seeds)).select(*cols)
        return seeds.unionByName(read_paths(self.spark, self.schema, [self.path]).select(*cols))

    def append(self, df: DataFrame) -> None:
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if self.partition_by:
            # Few files for each partition: otherwise every task writes one to each.
            rows = rows.hint("rebalance", *map(F.col, self.partition_by))
        rows.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def touched_partitions(source: DataFrame, columns: Sequence[str]) -> Column:
    """A partition filter spanning the ``columns`` values present in ``source``.

    Each column is limited to the range from its smallest to its largest
    value, and NULL if the source has any. One row of bounds reaches the
    driver whatever the size of the source; a literal filter on partition
    columns is applied to the file listing, so partitions outside are never
    opened.
    """
    bounds = source.agg(*(f(c).alias(f"{n}_{c}") for c in columns for n, f in (
        ("least", F.min), ("most", F.max), ("nulls", lambda x: F.count(F.when(F.col(x).isNull(), 1)))))).first()
    cond = F.lit(True)
    for c in columns:
        within = F.lit(False)
        if bounds[f"least_{c}"] is not None:
            within = F.col(c).between(F.lit(bounds[f"least_{c}"]), F.lit(bounds[f"most_{c}"]))
        if bounds[f"nulls_{c}"]:
            within = within | F.col(c).isNull()
        cond = cond & within
    return cond


def merge_insert_only(target: AppendOnlyTable, source: DataFrame, keys: Sequence[str],
                      null_safe: bool = True) -> DataFrame:
    """Append the source rows that have no match in the target on ``keys``.

    Never updates or deletes. Source rows repeating a key among themselves
    are inserted once. Returns the inserted rows. When the target is
    partitioned on key columns, only partitions in the source's range are
    read (see :func:`touched_partitions`), so a merge costs those
    partitions, not the whole table.
    """
    existing = target.read().select(*keys)
    pruning = [k for k in target.partition_by if k in keys]
    if pruning:
        existing = existing.where(touched_partitions(source, pruning))
    existing = existing.distinct().hint("merge")  # both sides are sorted: no keys pass through Spark's driver
    src = source.dropDuplicates(list(keys))
    new = materialize(src.join(existing, key_match(src, existing, keys, null_safe), "left_anti"))
    target.append(new)
    return new


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return a scan of it.

    Used where several branches read one expensive result: each branch then
    scans only its columns instead of recomputing the whole lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
