"""Tests for properties shared by all jobs and for the CLI."""

import inspect
from types import SimpleNamespace

import pytest

from forecourt import cli
from forecourt.jobs import JOBS
from forecourt.operators.dedupe import merge_typed_listings
from forecourt.plans import cards, features, merge
from forecourt.sources.storage import materialize, scratch_path
from forecourt.sources.tables import read_table, repartition_small_scan
from tests.support.compare import run_jobs_concurrently
from tests.support.tables import Tables

JOBS_WITHOUT_MODEL_DIR = [
    name
    for name, job in JOBS.items()
    if "model_dir" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def results_without_data(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark,
        Tables.create(tmp_path_factory.mktemp("empty")),
        map(JOBS.get, JOBS_WITHOUT_MODEL_DIR),
    )


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_merge_uses_two_shuffles_with_a_partial_group_limit_before_each(
    spark, sample, capsys
):
    plan = get_explain_output(
        merge_typed_listings(read_table(spark, sample.path, "feed_listings")), capsys
    )
    assert plan.count("hashpartitioning") == plan.count("1, Partial") == 2
    assert "Python" not in plan


def test_card_normalization_broadcasts_the_catalog(spark, sample, capsys):
    plan = get_explain_output(cards.type_cards_b(spark, sample.path), capsys)
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (features.split_train_test, "listing_id:bigint,price:bigint"),
        (
            merge.fingerprint_listings,
            "record_id:bigint,title:string,price:bigint,year:bigint",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, sample, capsys, job, columns):
    assert f"ReadSchema: struct<{columns}>" in get_explain_output(
        job(spark, sample.path), capsys
    )


def test_scratch_tables_use_the_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_a_checkpoint_dir_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "table")


def test_only_small_scans_are_repartitioned(spark, tmp_path):
    tables = Tables.create(tmp_path, searches=[{"search_id": 1}])
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            read_table(spark, tables.path, "searches")
        ).rdd.getNumPartitions()
        == parallelism
    )
    for _ in range(parallelism):
        tables.add_file("searches", [{"search_id": 1}])
    multi_file_df = read_table(spark, tables.path, "searches")
    assert repartition_small_scan(multi_file_df) is multi_file_df


def test_cli_passes_options_and_reports_the_row_count(
    spark, small_sample, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "top_models",
            small_sample.path,
            "--limit",
            "3",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert "3 rows" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3

    cli.main(
        [
            "merge_listings",
            small_sample.path,
            "--out-dir",
            str(tmp_path),
            "--keep-zero-mileage",
        ]
    )
    assert (
        not spark.read.parquet(str(tmp_path / "merged"))
        .filter("mileage_km = 0")
        .isEmpty()
    )
    with pytest.raises(SystemExit):
        cli.main(["merge_listings", small_sample.path])
