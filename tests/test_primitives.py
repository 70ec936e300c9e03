"""Tests that skew-safe operators match their naive reference implementations."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from forecourt.operators import joins
from forecourt.operators.components import connected_components
from forecourt.operators.grouping import (
    count_before,
    max_before,
    min_after,
    min_before,
    sum_before,
    with_running_aggregates,
)
from forecourt.operators.quantiles import exact_quantiles
from forecourt.plans import features
from forecourt.sources.storage import materialize, release, releases_scratch
from tests.support import brute_merge
from tests.support.compare import assert_same_rows, group_rows, collect_rows


def test_running_aggregates_span_partition_boundaries(spark, like_a_large_table):
    rng = Random(1)
    rows = [
        {
            "key": rng.choice("a" * 40 + "bcdefghijklm"),
            "place": position,
            "value": rng.choice([None, position % 37 - 9]),
        }
        for position in range(400)
    ]
    value = col("value")
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        earlier=count_before(),
        total=sum_before(value),
        low=min_before(value),
        high=max_before(value),
        coming=min_after(value),
    )

    expected = []
    for group in group_rows(rows, "key").values():
        for index, row in enumerate(group):
            preceding, following = (
                [other["value"] for other in window_rows if other["value"] is not None]
                for window_rows in (group[:index], group[index + 1 :])
            )
            extremes = {
                "low": min(preceding, default=None),
                "high": max(preceding, default=None),
                "coming": min(following, default=None),
            }
            expected.append(
                {**row, "earlier": index, "total": sum(preceding), **extremes}
            )
    assert_same_rows(result_df, expected)


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "one": [5.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "signs": [-1e300, -2.0, -0.0, 0.0, 1e-300, 1e300],
        "ties": [7.0] * 50 + [8.0] * 50,
        "narrow": (1e9 + rng.random(501)).tolist(),
        "wide": rng.standard_cauchy(2000).tolist(),
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nulls", None)]
    probabilities = {"low": 0.0, "p10": 0.1, "median": 0.5, "high": 1.0}
    expected = [
        {"key": key, "count": len(values)}
        | {
            name: np.quantile(values, probability)
            for name, probability in probabilities.items()
        }
        for key, values in groups.items()
    ]
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        **probabilities,
    )
    assert_same_rows(result_df, expected, tolerance=1e-14)


def test_connected_components_on_chain_star_and_small_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1400))]
    edges += [tuple(rng.sample(range(-400, 0), 2)) for _ in range(170)]
    labels = collect_rows(
        connected_components(
            spark.createDataFrame(edges * 2, "left bigint, right bigint")
        )
    )

    actual = {
        key: frozenset(row["node"] for row in rows)
        for (key,), rows in group_rows(labels, "component").items()
    }
    expected = brute_merge.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(labels) == len(expected)
    assert all(expected[component] == members for component, members in actual.items())


def test_large_lookup_join_distributes_a_hot_key_across_partitions(
    spark, monkeypatch, like_a_large_table
):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).when(col("id") > 9, col("id"))
    )
    lookup_df = spark.range(0, 30_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )

    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"])

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    by_key_and_partition = group_rows(
        collect_rows(joined_df.withColumn("task", spark_partition_id())), "key", "task"
    )
    assert max(map(len, by_key_and_partition.values())) < 2000


def test_large_lookup_join_shuffles_each_side_once_with_mismatched_key_types(
    spark, like_a_large_table
):
    skewed_df = spark.range(3_000).withColumn(
        "key", greatest(col("id") - 1_000, lit(0)).cast("int")
    )
    lookup_df = spark.range(0, 3_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )

    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "inner")

    assert (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))


def test_scratch_tables_are_released_unless_the_result_reads_them(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_files = []

    @releases_scratch
    def materialize_twice(df):
        first_df = materialize(df)
        second_df = materialize(
            first_df.withColumn("odd", col("id") % 2), partition_by=("odd",)
        )
        scratch_files.extend(
            Path(urlparse(table.inputFiles()[0]).path)
            for table in (first_df, second_df)
        )
        release(df)
        return second_df.select("id")

    result_df = releases_scratch(
        lambda: materialize_twice(materialize_twice(input_df))
    )()

    assert [file.exists() for file in scratch_files] == [False, False, False, True]
    assert result_df.count() == input_df.count() == 3
