"""Loads and streams give the result of one batch, however rows arrive and wherever a run stops."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from forecourt.operators.incremental import IncrementalMerge
from forecourt.plans import loads, loads_sql
from forecourt.session import setting
from forecourt.sources.state import AppendTable, KeyedTable
from forecourt.streaming import crawl, listings
from tests.support import brute_cards, brute_merge
from tests.support.compare import assert_same_rows, group_rows
from tests.support.stopping import Stopped, inject_commit_failure
from tests.support.tables import Tables


def merged_so_far(tables):
    merged = brute_merge.deduplicate_listings(brute_merge.clean_records(tables))
    return [
        {**row, "load_month": row["loaded_at"].date().replace(day=1)} for row in merged
    ]


def expected_captured_cards(tables):
    catalog = tables.rows("model_catalog")
    return [
        brute_cards.normalize_card(card, card["layout"], catalog)
        for card in brute_cards.extract_captured_cards(tables)
    ]


def expected_distinct_offers(tables):
    groups = group_rows(brute_merge.clean_records(tables), "fingerprint").values()
    return [
        {**rows[0], "last_seen": max(row["seen_at"] for row in rows)} for rows in groups
    ]


def make_sql_reference(statement):
    return lambda tables: tables.sql(statement)


def compute_expected_rows(arrived, expected, folder):
    present = {path.stem: arrived.rows(path.stem) for path in arrived.folder.iterdir()}
    return expected(Tables.create(folder, **present))


def test_streams_set_bad_input_aside(spark, awkward, tmp_path):
    crawl.stream_pages_to_listings(spark, awkward.path, tmp_path / "pages")
    failed = spark.read.parquet(str(tmp_path / "pages" / "failed_captures")).drop(
        "version"
    )
    assert_same_rows(
        failed,
        [
            capture
            for capture in awkward.records("result_pages")
            if capture["status"] != 200
        ],
    )

    listings.stream_merge_feed_files(spark, awkward.path, tmp_path / "files")
    quarantine = spark.read.parquet(str(tmp_path / "files" / "quarantine")).drop(
        "version"
    )
    assert_same_rows(
        quarantine,
        [
            {**file, "reason": file["problem"]}
            for file in brute_merge.parse_feed_files(awkward)
            if file["problem"]
        ],
    )


def test_incremental_merge_equals_a_full_merge(spark, tables):
    assert_same_rows(loads.incremental_merge(spark, tables.path), merged_so_far(tables))


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (loads.incremental_merge, "merged", merged_so_far),
        (
            loads.upsert_current_listings,
            "current",
            make_sql_reference(loads_sql.CURRENT_LISTINGS),
        ),
    ],
    ids=["incremental_merge", "upsert_current_listings"],
)
def test_loads_resume_without_their_earlier_input(
    spark, awkward, tmp_path, monkeypatch, job, table, expected
):
    def months(*numbers):
        rows = [
            row
            for row in awkward.rows("feed_listings")
            if row["loaded_at"].month in numbers
        ]
        return Tables.create(tmp_path / "-".join(map(str, numbers)), feed_listings=rows)

    january, out_dir = months(1), tmp_path / "out"
    assert_same_rows(
        job(spark, awkward.path, out_dir, last_month="2025-01"), expected(january)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_commit_failure(patch, lambda folder: f"/{table}/000000000002" in folder)
        job(spark, months(2, 3, 4).path, out_dir)

    assert_same_rows(job(spark, january.path, out_dir), expected(months(1, 2)))
    assert_same_rows(job(spark, months(3, 4).path, out_dir), expected(awkward))
    assert_same_rows(job(spark, awkward.path, out_dir), expected(awkward))


@pytest.mark.parametrize(
    "job",
    [loads.incremental_merge, loads.upsert_current_listings],
    ids=lambda job: job.__name__,
)
def test_rows_that_come_late_for_a_month_are_loaded_and_applied_files_are_not_read(
    spark, tmp_path, job
):
    def record(number, month, day):
        times = dict.fromkeys(
            ["seen_at", "loaded_at"], datetime(2025, month, day, tzinfo=UTC)
        )
        return {
            "record_id": number,
            "source_rank": 0,
            "source": "s",
            "link": f"ad{number}",
            "price": number,
        } | times

    arrived = Tables.create(tmp_path / "in", feed_listings=[record(1, 2, 5)])
    out_dir = tmp_path / "out"
    assert job(spark, arrived.path, out_dir).count() == 1
    arrived.add_file(
        "feed_listings", [record(1, 2, 5), record(2, 2, 20), record(3, 1, 9)]
    )

    for _ in range(2):
        assert_same_rows(job(spark, arrived.path, out_dir), job(spark, arrived.path))
    journal = spark.read.parquet(str(out_dir / "loads")).orderBy("version").collect()
    assert [(row.file_path[-9:], row.load) for row in journal] == [
        ("0.parquet", 202502),
        ("1.parquet", 202501),
        ("1.parquet", 202502),
    ]


def count_scanned_rows(frame):
    """The rows that the Parquet scans of a query pass on."""
    with setting(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "_removed" in leaf.output().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_an_update_of_one_batch_reads_only_its_part_of_the_state(
    spark, tmp_path, monkeypatch
):
    def load(rank, ids, fingerprint):
        return ids.selectExpr(
            "id div 100 AS batch_id",
            f"{rank} AS rank",
            "id",
            "string(id) AS link",
            f"{fingerprint} AS fingerprint",
        )

    history = load(1, spark.range(200_000, numPartitions=4), "string(id % 50)")
    merge = IncrementalMerge(history, str(tmp_path), ["rank", "id"], ["batch_id"])
    merge.apply(0, history)
    read, scanned = KeyedTable.read, []

    def counted(table, *arguments, **options):
        scanned.append(count_scanned_rows(read(table, *arguments, **options)))
        return read(table, *arguments, **options)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", counted)
        merge.apply(1, load(0, spark.range(70_000, 70_001), "'new'"))

    assert len(scanned) == 3 and 0 < min(scanned) and max(scanned) < 20_000
    changed = merge.merged.read().filter("id IN (70000, 70050)")
    assert sorted(map(tuple, changed.select("rank", "id").collect())) == [
        (0, 70_000),
        (1, 70_050),
    ]


def test_small_updates_are_merged_without_rewriting_a_large_table(spark, tmp_path):
    def rows(start, end, value):
        return spark.range(start, end, numPartitions=1).select(
            col("id").cast("string").alias("key"), lit(value).alias("value")
        )

    table = KeyedTable(
        spark, str(tmp_path), ["key"], rows(0, 0, 0).schema, compact_after=2
    )
    for version, changes in enumerate(
        [rows(0, 50_000, 1), rows(0, 2, 0), rows(1, 3, 2), rows(3, 4, 3), rows(4, 5, 0)]
    ):
        table.update(version, changes, remove_where=col("value") == 0)

    folders_read = sorted({path.split("/")[-2] for path in table.read().inputFiles()})
    assert folders_read == [
        "000000000000-changes",
        "000000000003-over-000000000000",
        "000000000004-changes",
    ]
    assert dict(table.read(rows(0, 6, 0)).collect()) == {"1": 2, "2": 2, "3": 3, "5": 1}
    assert count_scanned_rows(table.read(rows(0, 6, 0))) < 20_000


def test_stream_state_is_kept_in_rocksdb(spark, awkward, tmp_path):
    listings.stream_price_drops(spark, awkward.path, tmp_path)
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_rows_without_a_link_are_set_aside_once(spark, awkward, tmp_path):
    for _ in range(2):
        loads.upsert_current_listings(spark, awkward.path, tmp_path)
    expected = [
        row
        for row in awkward.records("feed_listings")
        if not (row["link"] or "").strip(" ")
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "without_link")).select(*expected[0]),
        expected,
    )


def test_keyed_table_replaces_removes_and_takes_snapshots(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "key string, value int").coalesce(1)

    table = KeyedTable(spark, str(tmp_path), ["key"], rows().schema, compact_after=2)
    steps = [
        (
            0,
            rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)),
            [("a", 1), ("a", 2), ("b", 3), ("c", 4)],
        ),
        (2, rows(("a", 5), ("b", 0)), [("a", 5), ("c", 4)]),
        (2, rows(("replayed", 9)), [("a", 5), ("c", 4)]),
        (3, rows(("a", 0), ("a", 6)), [("a", 6), ("c", 4)]),
        (10, rows(("b", 7), ("c", 0)), [("a", 6), ("b", 7)]),
    ]
    assert table.read().isEmpty()
    for version, changes, expected in steps:
        table.update(version, changes, remove_where=col("value") == 0)
        assert sorted(map(tuple, table.read().collect())) == expected
    assert table.latest_version() == 10
    folders_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert folders_read == {"000000000003-snapshot", "000000000010-changes"}


def test_append_table_ignores_a_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    for version, size in ((0, 2), (1, 3), (1, 50)):
        table.append(version, spark.range(size))
    assert table.read().count() == 5
