"""Group WARC records into captures: a response with its associated request and metadata records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    lit,
    struct,
    when,
)

from forecourt.operators.grouping import first_per_key
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize, releases_scratch

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


@releases_scratch
def assemble_captures(records: DataFrame) -> DataFrame:
    """Group ``read_archives`` records into rows of ``capture_id``, ``response``, ``requests`` and ``metadata``.

    A capture is a response, revisit or resource record. A request or metadata record belongs to it if either
    references the other in ``concurrent_to``, or if it references a directly linked request or metadata record.
    Links may span files. If a record matches several captures, direct links take precedence, then the lowest
    capture id. Both arrays are sorted by file and position, and extra columns are kept in the nested records.

    Unmatched request and metadata records get a row with a null ``response``. Any other record type, such as
    ``warcinfo`` or ``damaged``, becomes the ``response`` of its own row. Records are deduplicated by id, and a
    missing id is derived from the file and position. Empty input produces empty output.
    """
    fallback_id = concat_ws("#", "file", "position")
    keyed_df = records.withColumn("record_id", coalesce("record_id", fallback_id))
    staged_df = materialize(keyed_df.select("record_id", struct("*").alias("record")))
    record_type = col("record.record_type")
    is_companion = coalesce(record_type.isin(*COMPANION_TYPES), lit(False))
    mapping_df = _map_records_to_captures(
        staged_df.select("record_id", "record.record_type", "record.concurrent_to")
    )
    deduplicated_df = first_per_key(
        staged_df, ["record_id"], ["record.file", "record.position"]
    )
    return (
        deduplicated_df.join(mapping_df, "record_id", "left")
        .groupBy(
            coalesce(when(is_companion, col("capture_id")), "record_id").alias(
                "capture_id"
            )
        )
        .agg(
            first(when(~is_companion, col("record")), ignorenulls=True).alias(
                "response"
            ),
            _sort_by_file_position(
                collect_list(when(record_type == "request", col("record")))
            ).alias("requests"),
            _sort_by_file_position(
                collect_list(when(record_type == "metadata", col("record")))
            ).alias("metadata"),
        )
    )


@releases_scratch
def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column holding the full capture that a revisit refers to, or null if there is none."""
    refers_to = when(
        col("response.record_type") == "revisit", col("response.refers_to")
    )
    staged_df = materialize(
        captures.select("capture_id", "response", "requests", "metadata")
    )
    revisited_df = staged_df.join(
        staged_df.select(refers_to.alias("capture_id")).distinct(),
        "capture_id",
        "left_semi",
    )
    originals_df = revisited_df.select(
        col("capture_id").alias("refers_to"), struct("*").alias("original")
    )
    return lookup_join(
        staged_df.withColumn("refers_to", refers_to), originals_df, ["refers_to"]
    ).drop("refers_to")


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` for each ``record_id`` that is linked to a capture."""
    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    links_df = records.select(
        "record_id", "record_type", explode("concurrent_to").alias("named")
    )
    captures = records.filter(is_capture).select(
        col("record_id").alias("named"), lit(True).alias("found")
    )
    outgoing_df = materialize(
        links_df.filter(~is_capture)
        .drop("record_type")
        .join(captures.distinct(), "named", "left")
    )
    reverse_links_df = links_df.filter(is_capture).select("named", "record_id")
    direct_df = (
        outgoing_df.filter("found").select("record_id", "named").union(reverse_links_df)
    )
    direct_df = direct_df.groupBy("record_id").agg(F.min("named").alias("capture_id"))
    indirect_df = outgoing_df.filter(col("found").isNull()).join(
        direct_df.toDF("named", "capture_id"), "named"
    )
    ranked_df = direct_df.withColumn("steps", lit(1)).union(
        indirect_df.select("record_id", "capture_id", lit(2))
    )
    return ranked_df.groupBy("record_id").agg(
        F.min(struct("steps", "capture_id"))["capture_id"].alias("capture_id")
    )


def _sort_by_file_position(records: Column) -> Column:
    def compare(left: Column, right: Column) -> Column:
        left_key, right_key = (
            struct(record["file"], record["position"]) for record in (left, right)
        )
        return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)

    return array_sort(records, compare)
