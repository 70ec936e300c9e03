"""Skew-tolerant joins for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.session import task_count
from forecourt.sources.storage import materialize, stored_bytes

BROADCAST_LIMIT_BYTES = 10 << 20
NUM_SALTS = 1024

_KEY_BUCKETS = 1 << 14
_MIN_ROWS_PER_SALT = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    stored: bool = False,
) -> DataFrame:
    """Left- or inner-join ``rows`` to a lookup table, using a broadcast join or a salted join.

    ``lookup`` is materialized first to measure its size, unless it is a selection from a small ``stored``
    table. A small lookup is broadcast. For a large one, ``rows`` is counted by hash bucket of the join key.
    Rows in skewed buckets are salted by content hash into up to ``NUM_SALTS`` groups, and only the lookup
    rows in those buckets are replicated. This splits a hot key, provided that its rows differ, and shuffles
    each side only once. ``rows`` is read twice, so it should be materialized or cheap to recompute.
    """
    if not stored or stored_bytes(lookup) > BROADCAST_LIMIT_BYTES:
        lookup = materialize(lookup)
    if stored_bytes(lookup) <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)

    # Cast the join keys to the same type, because equal numbers of different types hash differently.
    row_dtypes = dict(rows.dtypes)
    lookup_dtypes = dict(lookup.dtypes)
    cast_keys = (
        (
            col(key)
            if row_dtypes[key] == lookup_dtypes[key]
            else col(key).try_cast(row_dtypes[key])
        )
        for key in keys
    )
    bucket = pmod(xxhash64(*cast_keys), lit(_KEY_BUCKETS))
    bucket_counts = materialize(rows.groupBy(bucket.alias("_bucket")).count())
    rows_per_salt = max(
        4 * (bucket_counts.agg(F.sum("count")).first()[0] or 0) // _KEY_BUCKETS,
        _MIN_ROWS_PER_SALT,
    )
    salt_count = least(ceil(col("count") / rows_per_salt), lit(NUM_SALTS))
    skewed_buckets = broadcast(
        bucket_counts.where(salt_count > 1).select(
            "_bucket", salt_count.alias("_salts")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = (
            df.withColumn("_bucket", bucket)
            .join(skewed_buckets, "_bucket", "left")
            .fillna(1, ["_salts"])
        )
        return with_salt_count.withColumn("_salt", salt).drop("_bucket", "_salts")

    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    return (
        add_salt(rows, pmod(xxhash64(*hashable_cols), "_salts"))
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Run a many-to-many inner join that spreads each hot key's row pairs across tasks.

    A side with more than ``tile_rows`` rows for a key is salted by content hash, and each left salt is joined with
    each right salt once. Other keys are not replicated. Both sides are read repeatedly, so they should be materialized.
    """
    salt_cols = ("_left", "_right")
    tagged_keys = left.select(*keys, lit(0).alias("_side")).union(
        right.select(*keys, lit(1))
    )
    count_exprs = (
        ceil(count_if(col("_side") == side) / tile_rows).alias(name)
        for side, name in enumerate(salt_cols)
    )
    salt_counts = materialize(
        tagged_keys.groupBy(*keys).agg(*count_exprs).where(greatest(*salt_cols) > 1)
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            lookup_join(rows.dropna(subset=list(keys)), salt_counts, keys, stored=True)
            .fillna(1, list(salt_cols))
            .where(col(other_salt_col) > 0)
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(task_count(rows.sparkSession), *keys, *salt_cols)
        )

    return (
        salt_and_replicate(left, *salt_cols)
        .join(salt_and_replicate(right, *reversed(salt_cols)), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int,
    left_sizes: DataFrame | None = None,
) -> PandasCogroupedOps:
    """Cogroup the keys present on both sides, limiting each UDF call to roughly ``tile_rows`` rows per side.

    A side with more rows for a key is salted by content hash, and each left salt is paired with each right salt
    once. Both sides are read twice, so they should be materialized or cheap to recompute. If ``left_sizes`` is
    given, its ``size`` column is summed per key and used as the left row count, so ``left`` is read only once.
    A key with a few large rows may then have empty left groups.
    """

    def count_salts(
        rows: DataFrame, output_col: str, size_col: str | None = None
    ) -> DataFrame:
        return rows.groupBy(key).agg(
            ceil(F.sum(size_col or lit(1)) / tile_rows).alias(output_col)
        )

    left_salt_counts = (
        count_salts(left, "_left")
        if left_sizes is None
        else count_salts(left_sizes, "_left", "size")
    )
    salt_counts = materialize(left_salt_counts.join(count_salts(right, "_right"), key))

    def group_by_tile(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        return (
            lookup_join(rows, salt_counts, [key], "inner", stored=True)
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(task_count(rows.sparkSession), *salt_counts.columns)
            .groupBy(*salt_counts.columns)
        )

    return group_by_tile(left, "_left", "_right").cogroup(
        group_by_tile(right, "_right", "_left")
    )
