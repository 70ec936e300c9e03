"""Split an input table's new files into monthly incremental loads and track which have been applied."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year
from pyspark.sql.types import StructType

from forecourt.functions.dates import utc_month
from forecourt.sources.state import AppendTable, KeyedTable
from forecourt.sources.storage import materialize
from forecourt.sources.tables import SCHEMAS, table_path

_FILE_KEY_COLUMNS = ["file_path", "file_size", "file_modification_time"]
_JOURNAL_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp, load int, ends_file boolean"


def with_load(listings_df: DataFrame) -> DataFrame:
    """Add ``load_month`` (the UTC month of ``loaded_at``) and ``load`` (that month as an integer, e.g. 202501)."""
    with_month_df = listings_df.withColumn("load_month", utc_month("loaded_at"))
    return with_month_df.withColumn(
        "load", year("load_month") * 100 + month("load_month")
    )


def pending_loads(
    data_dir: str,
    folder: str,
    target: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    last_month: str | None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(version, df)`` for each ``feed_listings`` load not yet applied to ``target``, oldest first.

    The ``loads`` table in ``folder`` records the (file, month) pairs in each version. A record is committed once
    ``target`` reaches that version. A file is never reread after its last month is applied, but a new or modified
    file triggers further loads for whichever months it covers, and these may contain previously loaded rows.
    ``transform`` is applied to all pending rows in one pass and must preserve the ``load`` column.
    """
    spark = target.spark
    version = target.latest_version()
    journal = AppendTable(spark, f"{folder}/loads", StructType.fromDDL(_JOURNAL_SCHEMA))
    applied_df = journal.read(through=version)
    paths = _list_pending_files(
        spark, table_path(data_dir, "feed_listings"), applied_df
    )
    if not paths:
        return
    source_df = spark.read.schema(SCHEMAS["feed_listings"]).parquet(*paths)
    file_loads_df = (
        with_load(source_df.select("_metadata.*", "loaded_at"))
        .select(*_FILE_KEY_COLUMNS, "load")
        .distinct()
    )
    flagged_df = file_loads_df.withColumn(
        "ends_file",
        col("load") == F.max("load").over(Window.partitionBy(*_FILE_KEY_COLUMNS)),
    )
    entries_df = materialize(
        flagged_df.join(applied_df, [*_FILE_KEY_COLUMNS, "load"], "left_anti")
    )
    loads = sorted(row.load for row in entries_df.select("load").distinct().collect())
    if last_month:
        loads = [
            load
            for load in loads
            if _load_start_time(load)
            <= datetime.strptime(last_month, "%Y-%m").replace(tzinfo=UTC)
        ]
    if not loads:
        return

    pending_df = with_load(
        source_df.filter(col("loaded_at") >= _load_start_time(loads[0]))
    ).filter(col("load").isin(loads))
    transformed_df = materialize(transform(pending_df), partition_by=("load",))
    for version, load in enumerate(loads, version + 1):
        journal.redo(version, entries_df.filter(col("load") == load))
        yield version, transformed_df.filter(col("load") == load).drop("load")


def _list_pending_files(
    spark: SparkSession, table_dir: str, applied_df: DataFrame
) -> list[str]:
    """List the files that are not fully loaded. Uses only file metadata; no file is opened."""
    files_df = (
        spark.read.format("binaryFile").load(table_dir).select("path", "_metadata.*")
    )
    return [
        row.path
        for row in files_df.join(
            applied_df.filter("ends_file"), _FILE_KEY_COLUMNS, "left_anti"
        )
        .select("path")
        .collect()
    ]


def _load_start_time(load: int) -> datetime:
    return datetime(*divmod(load, 100), 1, tzinfo=UTC)
