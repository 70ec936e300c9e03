"""Collect results and compare them as unordered rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import Tables


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def run_jobs_concurrently(
    spark: SparkSession, tables: Tables, jobs: Iterable[Callable]
) -> dict[Callable, Future]:
    """Return a future with each job's rows or exception. Jobs mostly wait on small tables, so run them concurrently."""
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: collect_rows(job(spark, tables.path)), job)
            for job in jobs
        }


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return dict(groups)


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    tolerance=1e-9,
) -> None:
    """Assert that rows match on all columns of ``actual``, ignoring row order and extra columns in ``expected``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []
    float_columns = {
        column
        for column in columns
        if any(isinstance(row[column], float) for row in actual)
    }

    def sort_key(row: dict) -> list:
        return [
            (row[column] is None, row[column])
            for column in sorted(columns, key=float_columns.__contains__)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def rank_correlation(rows: Iterable[dict], x_column: str, y_column: str) -> float:
    ranks = pd.DataFrame(rows)[[x_column, y_column]].dropna().rank()
    return ranks[x_column].corr(ranks[y_column])
