"""Versioned Parquet tables for incremental loads and streaming.

Each version is a folder that becomes visible only once it is marked finished, so commits are atomic.
Versions must increase, and already committed versions are skipped, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, rank, xxhash64
from pyspark.sql.types import IntegralType, StructType

from forecourt.sources.storage import (
    finished_subfolders,
    folder_bytes,
    is_finished,
    mark_finished,
)

# Use small row groups and pages to minimize the data read by point lookups.
PARQUET_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.row.count.limit": 2_000}

_PUSHDOWN_RANGES = 32
_SIZE_RATIO = 2


@dataclass(frozen=True)
class AppendTable:
    """A versioned, append-only table."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, through: int | None = None) -> DataFrame:
        """Read all committed versions, or only those up to and including ``through``."""
        folders = finished_subfolders(self.spark, self.path)
        selected_folders = [
            name
            for name in folders
            if through is None or int(name.removeprefix("version=")) <= through
        ]
        return _scan(self.spark, self.path, selected_folders, self.schema)

    def stream(self) -> DataFrame:
        """Read the table as a stream. Uncommitted versions are visible, so run it only after the writer succeeds."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/version=*"
        )

    def append(self, version: int, rows: DataFrame) -> None:
        if not is_finished(self.spark, f"{self.path}/version={version}"):
            self.redo(version, rows)

    def redo(self, version: int, rows: DataFrame) -> None:
        """Append ``rows`` as ``version``, overwriting any previous attempt at that version."""
        _commit(
            self.spark,
            rows.select(*self.schema.names),
            f"{self.path}/version={version}",
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key. Each version stores only the changed keys.

    Reads return each key's rows from the latest version that contains it. Files are sorted by the first key column
    (or its hash, if not an integer), so key lookups can skip data using Parquet statistics. When more than
    ``compact_after`` folders are live, size-tiered compaction merges the newest with older ones of similar size, so
    each row is rewritten a logarithmic number of times. Superseded folders are not read again and may be archived.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    compact_after: int = 16

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(map(_version, self._live_folders()), default=-1)

    def read(
        self, lookup_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current state or the state ``before`` a version, optionally filtered to keys in ``lookup_df``."""
        folders = self._live_folders(before)
        df = self._stored(folders)
        if lookup_df is not None and folders:
            keys_df = lookup_df.select(
                *(key for key in self.keys if key in lookup_df.columns)
            )
            df = df.filter(self._near(keys_df)).join(
                keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return (
            self._newest(df, folders)
            .filter(~col("_removed"))
            .select(*self.schema.names)
        )

    def update(
        self, version: int, rows: DataFrame, remove_where: Column | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys. Rows matching ``remove_where`` are tombstones."""
        if version > self.latest_version():
            self.redo(version, rows, remove_where)

    def redo(
        self, version: int, rows: DataFrame, remove_where: Column | None = None
    ) -> None:
        """Write ``version``, overwriting any previous attempt. Use for a table that commits together with another."""
        self._compact(self._live_folders(before=version))
        is_removed = lit(False) if remove_where is None else remove_where
        version_col = lit(version).cast("long")
        changes_df = rows.select(
            *self.schema.names,
            self._place().alias("_place"),
            is_removed.alias("_removed"),
            version_col.alias("_version"),
        )
        _commit(
            self.spark,
            changes_df.sortWithinPartitions("_place"),
            f"{self.path}/{version:012d}-changes",
        )

    def _compact(self, folders: Sequence[str]) -> None:
        if len(folders) <= self.compact_after:
            return
        sizes = [folder_bytes(self.spark, f"{self.path}/{name}") for name in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= _SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        df = self._newest(self._stored(folders[start:]), folders[start:])
        kind = f"over-{_version(folders[start - 1]):012d}" if start else "snapshot"
        compacted_df = (
            df if start else df.filter(~col("_removed"))
        ).repartitionByRange("_place", *self.keys)
        _commit(
            self.spark,
            compacted_df.sortWithinPartitions("_place"),
            f"{self.path}/{_version(folders[-1]):012d}-{kind}",
        )

    def _place(self) -> Column:
        key = self.keys[0]
        return (
            col(key).cast("long")
            if isinstance(self.schema[key].dataType, IntegralType)
            else xxhash64(key)
        )

    def _near(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate from a bounded number of sort key ranges that cover ``keys_df``."""
        sort_keys_df = keys_df.select(self._place().alias("_place")).dropna()
        sort_key = col("_place")
        low, high = sort_keys_df.agg(F.min(sort_key), F.max(sort_key)).first()
        if low == high:
            return sort_key == lit(low)
        bucket = floor(
            (sort_key.cast("double") - float(low)) * (_PUSHDOWN_RANGES / (high - low))
        )
        bucket_bounds = (
            sort_keys_df.groupBy(bucket).agg(F.min(sort_key), F.max(sort_key)).collect()
        )
        return reduce(
            or_,
            (
                sort_key.between(bucket_min, bucket_max)
                for _, bucket_min, bucket_max in bucket_bounds
            ),
        )

    def _newest(self, rows: DataFrame, folders: Sequence[str]) -> DataFrame:
        if len(folders) < 2:
            return rows
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        return (
            rows.withColumn("_age", rank().over(newest_first))
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_place", "long")
            .add("_removed", "boolean")
            .add("_version", "long")
        )
        return _scan(self.spark, self.path, folders, schema)

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the committed folders that have not been superseded by compaction, oldest first."""
        live = []
        for name in finished_subfolders(self.spark, self.path):
            if before is None or _version(name) < before:
                _, kind, *base = name.split("-")
                max_retained_version = (
                    _version(name)
                    if kind == "changes"
                    else int(base[0]) if base else -1
                )
                live = [
                    *(
                        folder
                        for folder in live
                        if _version(folder) <= max_retained_version
                    ),
                    name,
                ]
        return live


def _commit(spark: SparkSession, rows: DataFrame, folder: str) -> None:
    rows.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(folder)
    mark_finished(spark, folder)


def _scan(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema.toNullable()).limit(0)
    return spark.read.schema(schema).parquet(*(f"{path}/{name}" for name in folders))


def _version(folder_name: str) -> int:
    return int(folder_name.split("-")[0])
