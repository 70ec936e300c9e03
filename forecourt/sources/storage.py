"""Storage helpers for output tables and for scratch tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, nullcontext
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, substring

from forecourt.session import setting

_FINISHED_MARKER = "_FINISHED"
_BRAND_FOLDER = "brand_folder"
_FOLDER_NAME_CHARACTERS = 48
_PATH_CLASS = "org.apache.hadoop.fs.Path"
_CAN_CONCAT = "fs.capability.paths.concat"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders created by ``materialize`` in this run. ``release`` deletes only these.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_call_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("scratch_tables")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create a scratch folder accessible to all executors. It is deleted when the application exits."""
    path = f"{_shared_folder(spark)}/forecourt-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new ``scratch_path`` and delete it when the block exits."""
    folder = scratch_path(spark, label)
    try:
        yield folder
    finally:
        _remove_scratch(spark, folder)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared folder, if unset, so ``checkpoint`` can truncate lineage."""
    folder = _shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch folder."""
    return str(out_dir) if out_dir else scratch_path(spark, "output")


def write_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_by_brand(rows: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by brand, splitting large brands across tasks.

    The partition value is a sanitized copy of the brand. The original column is kept because folder
    names cannot hold arbitrary text or distinguish an empty string from null.
    """
    sanitized_brand = substring(
        regexp_replace("brand", "[^A-Za-z0-9-]", "_"), 1, _FOLDER_NAME_CHARACTERS
    )
    output_df = rows.withColumn(_BRAND_FOLDER, sanitized_brand)
    return write_table(
        output_df.hint("rebalance", _BRAND_FOLDER), path, (_BRAND_FOLDER,)
    ).drop(_BRAND_FOLDER)


def materialize(
    rows: DataFrame, partition_by: tuple[str, ...] = (), *, free_shuffles: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch table to compute them once and truncate lineage. The table survives executor loss.

    With ``free_shuffles``, upstream shuffle files are deleted immediately rather than at the driver's next garbage
    collection. This changes a session-wide setting, so do not use it with concurrent queries.
    """
    spark = rows.sparkSession
    folder = scratch_path(spark, "table")
    with setting(spark, _SHUFFLE_CLEANUP, "true") if free_shuffles else nullcontext():
        table = write_table(rows, folder, partition_by)
    _scratch_folders[table] = folder
    _call_scratch_tables.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            _remove_scratch(table.sparkSession, folder)


def releases_scratch(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    """Decorate a function to release the scratch tables it creates, except those its result depends on."""

    @functools.wraps(function)
    def wrapper(*args, **kwargs):
        created_tables: list[DataFrame] = []
        token = _call_scratch_tables.set(created_tables)
        try:
            result = function(*args, **kwargs)
        finally:
            _call_scratch_tables.reset(token)
        input_files = (
            result.inputFiles() if created_tables and result is not None else []
        )
        referenced_folders = {
            name for file in input_files for name in file.split("/")[:-1]
        }
        for table in created_tables:
            if _scratch_folders.get(table, "").rpartition("/")[2] in referenced_folders:
                _call_scratch_tables.get([]).append(table)
            else:
                release(table)
        return result

    return wrapper


def stored_bytes(table: DataFrame) -> int:
    """Return the total size in bytes of the folders containing the table's input files."""
    folders = {unquote(file.rpartition("/")[0]) for file in table.inputFiles()}
    return sum(folder_bytes(table.sparkSession, folder) for folder in folders)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete. The marker is a single empty file, so it appears atomically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{_FINISHED_MARKER}")
    fs.create(hadoop_path).close()


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_FINISHED_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path if ``path`` is on a local or mounted file system, otherwise None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        output_stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes())


def finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in subfolders(spark, folder)
        if is_finished(spark, f"{folder}/{name}")
    ]


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if ``folder`` does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def concat_part_files(spark: SparkSession, folder: str, path: str) -> None:
    """Concatenate a scratch folder's part files in partition order and atomically rename the result to ``path``.

    Uses native concat where supported (e.g. HDFS), which only relinks blocks. Otherwise falls back to a buffered copy.
    """
    source_fs, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*")
    target_fs, target_path = _resolve_hadoop_path(spark, path)
    parts = [status.getPath() for status in source_fs.globStatus(pattern)]
    parts.sort(key=lambda part: int(part.getName().split("-")[1]))
    can_concat = (
        source_fs.getUri() == target_fs.getUri()
        and target_fs.hasPathCapability(target_path, _CAN_CONCAT)
    )
    _, temp_path = _resolve_hadoop_path(
        spark,
        f"{folder if can_concat else target_path.getParent().toString()}/_joining",
    )
    with closing(target_fs.create(temp_path, True)) as output_stream:
        for part in [] if can_concat else parts:
            with closing(source_fs.open(part)) as input_stream:
                input_stream.transferTo(output_stream)
    if can_concat:
        source_paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, _PATH_CLASS), len(parts)
        )
        source_paths[:] = parts
        target_fs.concat(temp_path, source_paths)
    if not (
        target_fs.mkdirs(target_path.getParent())
        and target_fs.rename(temp_path, target_path)
    ):
        raise OSError(f"Could not create {path}.")


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can read."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
