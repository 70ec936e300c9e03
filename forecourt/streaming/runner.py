"""Write streams to Parquet tables with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch ID, and the sinks are idempotent:
they skip IDs that are already committed. No job sets a watermark because rows may be arbitrarily late, so
state is retained for every key, in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from forecourt.session import setting
from forecourt.sources.state import KeyedTable
from forecourt.sources.storage import (
    finished_subfolders,
    is_finished,
    mark_finished,
    releases_scratch,
    scratch_path,
)

FILES_PER_BATCH = 10_000

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_micro_batches(
    stream_df: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each pending micro-batch and its batch ID, then stop.

    Each batch is staged to Parquet first, so it can be read repeatedly without accessing the state store
    again, and can use adaptive skew handling, which streaming plans do not support.
    """
    spark = stream_df.sparkSession
    staging_path = scratch_path(spark, "batch")

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(staging_path)
        process_batch(
            spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
        )

    _run_query(stream_df, job_dir, "append", stage_and_process)


def upsert_aggregates(
    aggregates_df: DataFrame,
    job_dir: str,
    table_name: str,
    key_cols: Sequence[str],
    remove_where: Column | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into the keyed table ``table_name`` and return the table's contents."""
    table = KeyedTable(
        aggregates_df.sparkSession,
        f"{job_dir}/{table_name}",
        key_cols,
        aggregates_df.schema,
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.latest_version():
            table.update(batch_id, updates_df, remove_where)
        else:
            # This batch is already committed to the table, but it must still be evaluated to advance the state store.
            updates_df.write.format("noop").mode("append").save()

    _run_query(aggregates_df, job_dir, "update", upsert_batch)
    return table.read()


def append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    job_dir: str,
    table_name: str,
) -> DataFrame:
    """Transform each micro-batch, append it to ``table_name`` in its own subdirectory, and return the table."""
    spark = stream_df.sparkSession
    table_dir = f"{job_dir}/{table_name}"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_finished(spark, batch_dir := f"{table_dir}/batch={batch_id}"):
            transform(batch_df).write.mode("overwrite").parquet(batch_dir)
            mark_finished(spark, batch_dir)

    run_micro_batches(stream_df, job_dir, append_batch)
    return spark.read.schema(schema).parquet(
        *(f"{table_dir}/{name}" for name in finished_subfolders(spark, table_dir))
    )


def _run_query(
    stream_df: DataFrame,
    job_dir: str,
    mode: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        releases_scratch(process_batch)
    )
    with setting(stream_df.sparkSession, _STATE_STORE, _ROCKSDB):
        query = (
            writer.option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
