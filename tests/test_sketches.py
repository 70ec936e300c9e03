"""Tests that sketches stay within their error bounds, including on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from forecourt.plans import features_sql, sketches
from tests.support import brute_merge
from tests.support.awkward import START
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from tests.support.tables import Tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = Random(5)
    rows = [
        {
            **dict.fromkeys(["record_id", "listing_id"], row_id),
            **dict.fromkeys(
                ["seen_at", "listed_at"], START + timedelta(days=row_id % 20)
            ),
            "source_rank": 0,
            "source": "lot-a.example",
            "price": int(rng.lognormvariate(10, 1)) + 1,
            "mileage_km": rng.randrange(300_000),
            "link": rng.choices(
                ["hot", "warm", "cool", str(row_id)], [300, 12, 4, 684]
            )[0],
        }
        for row_id in range(90_000)
    ]
    return Tables.create(
        tmp_path_factory.mktemp("crowded"), feed_listings=rows, market_listings=rows
    )


@pytest.fixture(params=["sample", "awkward", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def explode_periods(rows, column):
    return [
        {**row, "period": period}
        for row in rows
        for period in (f"{row[column]:%Y-%m}", "all")
    ]


def is_within_rank_error(value, sorted_values, target_rank, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_price_percentiles(spark, tables):
    priced_rows = [
        row for row in tables.rows("market_listings") if (row["price"] or 0) > 0
    ]
    normalized_rows = [
        {**row, "brand": "Unknown" if row["brand"] is None else row["brand"]}
        for row in priced_rows
    ]
    groups = group_rows(
        explode_periods(normalized_rows, "listed_at"), "brand", "period"
    )
    result = group_rows(
        collect_rows(sketches.approx_price_quantiles(spark, tables.path)),
        "brand",
        "period",
    )
    assert result.keys() == groups.keys()
    for key, [row] in result.items():
        prices = sorted(listing["price"] for listing in groups[key])
        assert row["listings"] == len(prices)
        for percentile in (10, 50, 90):
            assert is_within_rank_error(
                row[f"p{percentile}"],
                prices,
                percentile / 100 * len(prices),
                0.01 * len(prices) + 1,
            )


def test_distinct_counts(spark, tables):
    rows = [
        {**brute_merge.cleaned(row), "link": (row["link"] or "").strip(" ")}
        for row in tables.rows("feed_listings")
    ]
    groups = group_rows(explode_periods(rows, "seen_at"), "source", "period")
    result = group_rows(
        collect_rows(sketches.approx_distinct_listings(spark, tables.path)),
        "source",
        "period",
    )
    assert result.keys() == groups.keys()
    for key, [row] in result.items():
        assert row["delivered"] == len(groups[key])
        for estimate_column, source_column in (
            ("links", "link"),
            ("offers", "fingerprint"),
        ):
            assert row[estimate_column] == pytest.approx(
                len({listing[source_column] for listing in groups[key]} - {""}),
                rel=0.05,
                abs=2,
            )


def test_duplicate_rows_do_not_change_distinct_counts(spark, crowded, tmp_path):
    rows = crowded.rows("feed_listings")
    with_duplicates = Tables.create(tmp_path, feed_listings=rows[::-3] + rows)
    assert_same_rows(
        *(
            sketches.approx_distinct_listings(spark, tables.path).drop("delivered")
            for tables in (with_duplicates, crowded)
        )
    )


def test_frequent_values(spark, tables):
    result = group_rows(
        collect_rows(sketches.approx_frequent_values(spark, tables.path)), "field"
    )
    for field in ("link", "model", "province_city"):
        counts = Counter(
            row[field] for row in tables.rows("feed_listings") if row[field] is not None
        )
        total, reported = counts.total(), result.get((field,), [])
        assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
            row["value"] for row in reported
        }
        for row in reported:
            assert row["total"] == total and counts[row["value"]] >= 0.005 * total
            assert abs(row["estimate"] - counts[row["value"]]) <= 0.005 * total


def test_median_imputation(spark, tables, tmp_path):
    rows = tables.sql(
        f"FROM ({features_sql.COMPARISON_FRAME}) JOIN ({features_sql.SPLIT_TRAIN_TEST}) USING (listing_id)"
    )
    result = collect_rows(sketches.approx_impute_medians(spark, tables.path, tmp_path))
    assert {stats["feature"] for stats in result} == {"age", "mileage", "price_per_km"}
    for stats in result:
        feature = stats["feature"]
        values = sorted(
            row[feature]
            for row in rows
            if row["split"] == "train" and row[feature] is not None
        )
        assert (stats["train_values"], stats["to_fill"]) == (
            len(values),
            sum(row[feature] is None for row in rows),
        )
        if values:
            assert is_within_rank_error(
                stats["fill_value"], values, len(values) / 2, 0.001 * len(values) + 1
            )
        else:
            assert stats["fill_value"] is None
        rows = [
            row | {feature: stats["fill_value"]} if row[feature] is None else row
            for row in rows
        ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "filled")), rows)
