"""Write and read text files partitioned by a high-cardinality key."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, regexp_extract, spark_partition_id
from pyspark.sql.types import IntegralType

from forecourt.session import setting, task_count
from forecourt.sources.storage import materialize, mounted_path

# A single task reads a key's files up to this total size. Larger partitions are split across tasks.
SMALL_FILE_BYTES = 16 << 20

_BATCH_BYTES = 1 << 20
_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"


def write_lines_by_key(lines_df: DataFrame, key_col: str, base_dir: str) -> None:
    """Write ``line`` values to ``<base_dir>/<key_col>=<value>/``, one file per key and task, overwriting old output.

    Partitions must be sorted by the key. On a mounted file system, Hadoop without its native library forks a process
    to set the permissions of every directory and file, and the driver then moves them sequentially. To avoid this,
    tasks write the files directly; Spark still clears the directory first and writes the success marker afterwards.
    """
    local_root = mounted_path(lines_df.sparkSession, base_dir)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (value, partition_id), key_rows in groupby(rows, itemgetter(0, 1)):
            partition_dir = Path(local_root, _partition_folder(key_col, value))
            partition_dir.mkdir(parents=True, exist_ok=True)
            # Readers ignore the hidden temp file, and a retried task replaces its output files atomically.
            temp_path = partition_dir / f".{uuid.uuid4().hex}"
            with temp_path.open("wb") as file:
                file.writelines(line + b"\n" for _, _, line in key_rows)
            temp_path.replace(partition_dir / f"part-{partition_id:05d}-c000.txt")
        yield from ()

    lines_df = lines_df.select(key_col, "line")
    if local_root and isinstance(lines_df.schema[key_col].dataType, IntegralType):
        encoded_df = lines_df.select(
            key_col, spark_partition_id(), col("line").cast("binary")
        )
        lines_df = encoded_df.mapInArrow(write_files, lines_df.schema)
    writer = lines_df.write.mode("overwrite").options(
        maxRecordsPerFile=0, partitionOverwriteMode="static"
    )
    writer.partitionBy(key_col).text(base_dir)


def read_lines_by_key(keys_df: DataFrame, key_col: str, base_dir: str) -> DataFrame:
    """Read each ``line`` written by ``write_lines_by_key`` with its integer key. ``keys_df`` needs one row per key.

    On a mounted file system, tasks list and read the small files to avoid a file listing on the driver.
    """
    spark = keys_df.sparkSession
    local_root = mounted_path(keys_df.sparkSession, base_dir)
    schema = pa.schema({key_col: pa.int64(), "line": pa.binary()})

    def read_with_spark(paths: list[str]) -> DataFrame:
        # By default, partition discovery launches one task per directory.
        with setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            task_count(spark),
        ):
            lines_df = spark.read.text(paths, recursiveFileLookup=True)
        value = regexp_extract("_metadata.file_path", "=([^=/]+)/[^/]+$", 1).cast(
            "bigint"
        )
        return lines_df.select(value, "value").toDF(key_col, "line")

    def list_partition_files(value: int | None) -> list[str]:
        partition_dir = f"{local_root}/{_partition_folder(key_col, value)}"
        try:
            return [
                f"{partition_dir}/{name}"
                for name in os.listdir(partition_dir)
                if name[0] not in "._"
            ]
        except FileNotFoundError:
            return []

    @arrow_udf("bigint")
    def get_partition_sizes(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                sum(map(os.path.getsize, list_partition_files(v)))
                for v in values.to_pylist()
            ],
            pa.int64(),
        )

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, lines, buffered_bytes = [], [], 0
        for value in (
            value for batch in batches for value in batch[key_col].to_pylist()
        ):
            for content in (
                Path(file).read_bytes() for file in list_partition_files(value)
            ):
                lines += content.splitlines()
                buffered_bytes += len(content)
            values += [value] * (len(lines) - len(values))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch([values, lines], schema=schema)
                values, lines, buffered_bytes = [], [], 0
        yield pa.record_batch([values, lines], schema=schema)

    if not local_root:
        return read_with_spark([base_dir])
    # Repartition explicitly: the keys are so small that a single task would otherwise process every directory.
    repartitioned_df = keys_df.select(col(key_col).cast("bigint")).repartition(
        task_count(spark)
    )
    sizes_df = materialize(
        repartitioned_df.withColumn("_bytes", get_partition_sizes(key_col))
    )
    is_small = col("_bytes") <= SMALL_FILE_BYTES
    small_df = (
        sizes_df.filter(is_small)
        .repartition(task_count(spark))
        .mapInArrow(read_files, f"`{key_col}` bigint, line binary")
    )
    lines_df = small_df.withColumn("line", col("line").cast("string"))
    large_dirs = [
        f"{base_dir}/{_partition_folder(key_col, value)}"
        for value, _ in sizes_df.filter(~is_small).collect()
    ]
    return lines_df.union(read_with_spark(large_dirs)) if large_dirs else lines_df


def _partition_folder(key_col: str, value: int | None) -> str:
    return f"{key_col}={_NULL_KEY if value is None else value}"
