"""Input table schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "model_catalog": "brand string, model string, priority int",
    "searches": "search_id bigint, layout string, brand string, location string, started_at timestamp",
    "result_pages": """
        capture_id bigint, search_id bigint, layout string, brand string, location string,
        page_no bigint, status int, fetched_at timestamp, html string""",
    "cards_a": """
        card_id bigint, brand string, seen_at timestamp, title string, price string, mileage string,
        proximity string, href string""",
    "cards_b": """
        card_id bigint, brand string, seen_at timestamp, title string, href string, price string,
        deal_text string, province_city string, details array<string>""",
    "feed_files": """
        file_id bigint, batch_id bigint, source_rank int, feed string, written_at timestamp, body string""",
    "feed_listings": """
        record_id bigint, source_rank int, source string, brand string, seen_at timestamp,
        loaded_at timestamp, title string, price bigint, mileage_km bigint, transmission string,
        fuel string, year bigint, model string, deal_tag string, province_city string, link string""",
    "market_listings": """
        listing_id bigint, listed_at timestamp, source string, brand string, title string, price bigint,
        mileage_km bigint, year bigint, model string, fuel string, transmission string, deal_tag string,
        province_city string, link string""",
    "price_requests": """
        request_id bigint, requested_at timestamp, brand string, model string, year double,
        mileage double, fuel string, transmission string, province_city string""",
}

_OPTIONAL_REQUEST_COLUMNS = {"fuel", "transmission", "province_city"}


def column_names(table_name: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table_name].split(",")]


def table_path(data_dir: str, table_name: str) -> str:
    """Return ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, path: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema. ``path`` overrides the default location in ``data_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        path or table_path(data_dir, table_name)
    )


def read_requests(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read deduplicated price requests. Optional columns absent from the files are dropped, not read as null."""
    requests = read_table(spark, data_dir, "price_requests", path)
    return requests.drop(*absent_request_columns(spark, data_dir, path)).distinct()


def absent_request_columns(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> set[str]:
    """Return the optional columns that are missing from the request files."""
    path = path or table_path(data_dir, "price_requests")
    if not read_table(spark, data_dir, "price_requests", path).inputFiles():
        return set()
    return _OPTIONAL_REQUEST_COLUMNS.difference(spark.read.parquet(path).columns)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    path_glob = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path_glob)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan that already has enough files or splits is returned unchanged, to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)
