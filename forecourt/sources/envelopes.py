"""Read and write JSON envelopes: files that contain a header and a ``listings`` array."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    first,
    from_json,
    input_file_name,
    lag,
    lead,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.json_values import parse_envelope, string_value
from forecourt.functions.text import null_if_empty
from forecourt.operators.joins import lookup_join
from forecourt.session import task_count
from forecourt.sources.large_envelopes import SPLIT_AT, parse_in_splits
from forecourt.sources.storage import (
    concat_part_files,
    materialize,
    scratch_folder,
    subfolders,
)
from forecourt.sources.text_files import read_lines_by_key, write_lines_by_key

# Size limits for reading and writing an envelope in a single task. Larger envelopes are split across tasks.
WHOLE_FILE_BYTES = 4 << 20
PART_BYTES = 64 << 20

_ENVELOPE_COLUMNS = ["file", "body", "problem", "header", "listings", "first_pos"]


def read_feed_folders(spark: SparkSession, feeds: Sequence[str]) -> DataFrame:
    """Read envelope files as one batch, with the columns ``read_envelopes`` returns for the ``feed_files`` table.

    Each feed is a file or a folder of files. Feeds are ranked in the order given, and their files are numbered
    in path order. The feed name is the fallback for files that specify no source. A file larger than
    ``WHOLE_FILE_BYTES`` is read in splits and returned as multiple rows with a null ``body``.
    """

    def scan_feeds(**options: object) -> list[DataFrame]:
        return [
            spark.read.text(str(feed), recursiveFileLookup=True, **options)
            for feed in feeds
        ]

    def union_scans(scans: Sequence[DataFrame]) -> DataFrame:
        file_size = col("_metadata.file_size")
        split_offset = col("_metadata.file_block_start").alias("split")
        keyed_scans = (
            scan.select(
                _file_key(lit(rank), col("_metadata.file_path")),
                file_size,
                split_offset,
                "value",
            )
            for rank, scan in enumerate(scans)
        )
        return reduce(DataFrame.unionByName, keyed_scans)

    whole_file_scans = scan_feeds(wholetext=True)
    is_large = col("file_size") > WHOLE_FILE_BYTES
    paths = [
        (rank, path)
        for rank, scan in enumerate(whole_file_scans)
        for path in sorted(scan.inputFiles())
    ]
    files_df = spark.createDataFrame(
        [
            (file_id, 0, rank, PurePosixPath(feeds[rank]).stem, path)
            for file_id, (rank, path) in enumerate(paths)
        ],
        "file_id bigint, batch_id bigint, source_rank int, feed string, path string",
    )
    metadata_df = spark.read.load(
        list(map(str, feeds)), "binaryFile", recursiveFileLookup=True
    )
    metadata_df = metadata_df.select(
        input_file_name(), "length", "modificationTime"
    ).toDF("path", "file_size", "written_at")
    files_df = materialize(
        files_df.join(metadata_df.distinct(), "path", "left").select(
            "*", _file_key("source_rank", "path")
        )
    )

    envelopes_df = read_envelopes(
        union_scans(whole_file_scans)
        .filter(~is_large)
        .withColumnRenamed("value", "body")
    )
    # Scans skip empty files, so add them back from the file list.
    empty_files_df = files_df.filter(zeroifnull("file_size") == 0).withColumn(
        "body", lit(None).cast("string")
    )
    dfs = [envelopes_df, read_envelopes(empty_files_df)]
    if not files_df.filter(is_large).isEmpty():
        dfs.append(
            parse_in_splits(
                union_scans(scan_feeds(lineSep=SPLIT_AT)).filter(is_large)
            ).withColumn("body", lit(None))
        )
    parsed_df = reduce(DataFrame.union, (df.select(_ENVELOPE_COLUMNS) for df in dfs))
    return lookup_join(
        parsed_df, files_df.drop("path", "file_size"), ["file"], stored=True
    ).drop("file")


def read_envelopes(files_df: DataFrame, *, with_listings: bool = True) -> DataFrame:
    """Parse ``body`` into ``problem``, ``header`` and ``listings``. ``first_pos`` is the first listing's index."""
    envelope = parse_envelope(col("body"), with_listings=with_listings)
    parsed_df = files_df.select("*", envelope.alias("_envelope")).select(
        *files_df.columns, "_envelope.*"
    )
    return parsed_df.withColumn("first_pos", lit(0))


def drop_parsed_bodies(envelopes_df: DataFrame) -> DataFrame:
    """Set ``body`` to null except for invalid files, which need to be quarantined."""
    return envelopes_df.withColumn(
        "body", when(col("problem").isNotNull(), col("body"))
    )


def unusable_files(envelopes_df: DataFrame) -> DataFrame:
    """Return the files that have no valid listings array, with the rejection ``reason``."""
    invalid_df = envelopes_df.filter(col("problem").isNotNull()).withColumnRenamed(
        "problem", "reason"
    )
    return invalid_df.select(
        "file_id", "batch_id", "source_rank", "feed", "written_at", "reason", "body"
    )


def header_text(key: str) -> Column:
    """Return the header value for ``key`` if it is a non-empty string, otherwise null."""
    return null_if_empty(string_value(col("header")[key]))


def envelope_source() -> Column:
    """Return the source from the envelope header, falling back to the feed name."""
    return coalesce(header_text("source"), "feed")


def unnest_listings(
    envelopes_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode ``listings`` into one row per object, with ``passthrough_cols``, the index ``pos`` and ``listing``."""
    selected_df = envelopes_df.select(*passthrough_cols, "first_pos", "listings")
    exploded_df = selected_df.select(
        *selected_df.columns[:-1], posexplode_outer("listings").alias("pos", "listing")
    )
    indexed_df = exploded_df.withColumn(
        "pos", (col("first_pos") + col("pos")).cast("int")
    ).drop("first_pos")
    return indexed_df.filter(col("listing").isNotNull())


def json_object(columns: Sequence[str], **raw_json_cols: Column) -> Column:
    """Serialize ``columns`` to a JSON object, preserving order and nulls, and append the pre-serialized values."""
    base_json = to_json(struct(*columns), {"ignoreNullFields": "false"})
    if not raw_json_cols:
        return base_json
    members = [
        concat(lit(f',"{key}":'), coalesce(text, lit("null")))
        for key, text in raw_json_cols.items()
    ]
    return concat(_strip_closing_brace(base_json), *members, lit("}"))


def write_envelopes(
    headers_df: DataFrame,
    listings_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    path: str,
) -> None:
    """Write one envelope per row of ``headers_df`` to ``<path>/<key>=<value>/``, overwriting existing output.

    ``listings_df`` holds the key, the ``order_by`` columns (which must be unique together within a key) and each
    serialized listing as ``json``. Envelopes are streamed line by line, never built as a single value. Those larger
    than ``PART_BYTES`` are range-partitioned, sorted and written in parallel, then concatenated. The layout is::

        {"brand":"velmora","total_number":2,"listings":
        [{"title":"first"}
        ,{"title":"last"}]
        }
    """
    spark = headers_df.sparkSession
    is_listing = col("is_listing")
    sort_key = struct(*order_by)
    header_line = concat(
        _strip_closing_brace(json_object(headers_df.drop(key).columns)),
        lit(',"listings":'),
    )
    df = headers_df.select(
        key, header_line.alias("json"), lit(False).alias("is_listing")
    ).unionByName(
        listings_df.select(key, "json", lit(True).alias("is_listing"), *order_by),
        allowMissingColumns=True,
    )

    def write_partitions(
        partitioned_df: DataFrame,
        follows_listing: Column,
        precedes_listing: Column,
        folder: str,
    ) -> None:
        prefix = when(~is_listing, "").when(follows_listing, ",").otherwise("[")
        suffix = (
            when(precedes_listing, "").when(is_listing, "]\n}").otherwise("\n[]\n}")
        )
        lines_df = partitioned_df.withColumn(
            "line", concat(prefix, "json", suffix)
        ).sortWithinPartitions(key, is_listing, *order_by)
        write_lines_by_key(lines_df, key, folder)

    large_keys_df = (
        listings_df.groupBy(key)
        .agg(F.sum(octet_length("json")).alias("bytes"))
        .filter(col("bytes") > PART_BYTES)
    )
    large_bytes = large_keys_df.agg(F.sum("bytes")).first()[0]
    small_df = (
        lookup_join(df, large_keys_df, [key]).filter(col("bytes").isNull())
        if large_bytes
        else df
    )
    file_window = Window.partitionBy(key).orderBy(is_listing, *order_by)
    neighbour_flags = lag(is_listing).over(file_window), lead(is_listing).over(
        file_window
    )
    write_partitions(
        small_df.repartition(task_count(spark), key), *neighbour_flags, path
    )
    if not large_bytes:
        return

    bounds_df = (
        lookup_join(listings_df, large_keys_df, [key], "inner")
        .groupBy(key)
        .agg(F.min(sort_key), F.max(sort_key))
    )
    large_df = lookup_join(df, bounds_df.toDF(key, "first", "last"), [key], "inner")
    range_partitioned_df = large_df.repartitionByRange(
        math.ceil(large_bytes / PART_BYTES), key, is_listing, *order_by
    )
    with scratch_folder(spark, "envelope-parts") as parts_dir:
        write_partitions(
            range_partitioned_df,
            sort_key != col("first"),
            ~is_listing | (sort_key != col("last")),
            parts_dir,
        )
        for name in subfolders(spark, parts_dir):
            concat_part_files(
                spark, f"{parts_dir}/{name}", f"{path}/{name}/envelope.txt"
            )


def summarize_envelopes(
    headers_df: DataFrame, key: str, path: str, listing_schema: str, agg_expr: Column
) -> DataFrame:
    """Read back ``write_envelopes`` output and return each file's header, an aggregate, and first and last title.

    ``headers_df`` only supplies the keys and the header schema. ``agg_expr`` aggregates the ``listing`` column.
    Files are read line by line so that large ones can be split across tasks.
    """
    line = col("line")
    lines_df = read_lines_by_key(headers_df, key, path).filter(~line.isin("[]", "}"))
    is_header = line.startswith("{")
    parsed_df = lines_df.select(
        key,
        when(
            is_header,
            from_json(concat(line, lit("null}")), headers_df.drop(key).schema),
        ).alias("header"),
        when(~is_header, from_json(btrim(line, lit("[,]")), listing_schema)).alias(
            "listing"
        ),
        line.startswith("[").alias("is_first"),
        line.endswith("]").alias("is_last"),
    )
    summary_df = parsed_df.groupBy(key).agg(
        first("header", ignorenulls=True).alias("header"),
        agg_expr,
        F.max(when(col("is_first"), col("listing.title"))).alias("first_title"),
        F.max(when(col("is_last"), col("listing.title"))).alias("last_title"),
    )
    return summary_df.select(key, "header.*", *summary_df.drop(key, "header").columns)


def _strip_closing_brace(json_text: Column) -> Column:
    return regexp_replace(json_text, r"\}\z", "")


def _file_key(source_rank: Column | str, path: Column | str) -> Column:
    """Hash the rank and path into a join key, normalizing the path as Spark uses both ``file:/`` and ``file:///``."""
    return xxhash64(source_rank, regexp_replace(path, r"^(\w+):/+", "$1:/")).alias(
        "file"
    )
