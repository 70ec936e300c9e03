"""Tests for price periods when one hot link accounts for most observations."""

from datetime import UTC, datetime, timedelta
from itertools import groupby
from random import Random

from forecourt.operators import history

START = datetime(2025, 1, 6, tzinfo=UTC)


def test_hot_link_is_split_across_partitions_and_price_runs_are_merged(
    spark, like_a_large_table
):
    rng = Random(3)
    prices = [
        *rng.choices([100, 200, 300], k=300),
        *[400] * 500,
        *rng.choices([100, 200], k=200),
    ]
    rows = [
        ("hot", START + timedelta(seconds=index // 400), index, price)
        for index, price in enumerate(prices)
    ]
    rows += [*rows[::7], ("cold", START, -1, 50), ("hot", START, -2, None)]
    observations_df = spark.createDataFrame(
        rows, "link string, seen_at timestamp, record_id bigint, price bigint"
    )

    periods = (
        history.price_periods(observations_df)
        .filter("link = 'hot'")
        .orderBy("version")
        .collect()
    )

    runs = [(price, len(list(run))) for price, run in groupby(prices)]
    assert [(row.version, (row.price, row.sightings)) for row in periods] == list(
        enumerate(runs, start=1)
    )
    assert [row.valid_to for row in periods] == [
        *(row.valid_from for row in periods[1:]),
        None,
    ]
    assert [row.change for row in periods] == [
        None,
        *(new[0] - old[0] for old, new in zip(runs, runs[1:])),
    ]
    partition_sizes = (
        history._price_runs_per_partition(observations_df)
        .groupBy("range")
        .sum("sightings")
        .collect()
    )
    assert max(size for _, size in partition_sizes) < len(prices) / 4
