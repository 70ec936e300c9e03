"""On-sale spells are computed from streaming state, without reading the sink table."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.sources.state import KeyedTable
from forecourt.streaming.listings import stream_on_sale_spells
from forecourt.streaming.listings_sql import ON_SALE_SPELLS
from forecourt.streaming.spells import sessionize_stream
from tests.support.compare import assert_same_rows
from tests.support.stopping import inject_commit_failure
from tests.support.tables import Tables

START = datetime(2025, 3, 1, tzinfo=UTC)
MAX_GAP = timedelta(hours=240)


def make_sighting(record_id, link, time_offset, price=None):
    timestamps = dict.fromkeys(["seen_at", "loaded_at"], START + time_offset)
    return {
        "record_id": record_id,
        "source_rank": 0,
        "source": "s",
        "link": link,
        "price": price,
    } | timestamps


def test_batch_updates_only_affected_ads_and_preaggregates_hot_keys(
    spark, tmp_path, monkeypatch
):
    history = [make_sighting(i, f"ad{i}", 0 * MAX_GAP, i) for i in range(8_000)]
    inputs = Tables.create(tmp_path / "in", feed_listings=history)
    out_dir = tmp_path / "out"
    stream_on_sale_spells(spark, inputs.path, out_dir)
    repeat_sightings = [
        make_sighting(10_000 + i, f"ad{i}", MAX_GAP) for i in range(5_000)
    ]
    hot_key_sightings = [
        make_sighting(20_000 + i, "ad0", timedelta(minutes=i)) for i in range(5_000)
    ]
    inputs.add_file("feed_listings", repeat_sightings + hot_key_sightings)
    original_read, versions_read = KeyedTable.read, []

    def spy_read(table, *args, **kwargs):
        versions_read.append(table.latest_version())
        return original_read(table, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    assert_same_rows(
        stream_on_sale_spells(spark, inputs.path, out_dir), inputs.sql(ON_SALE_SPELLS)
    )
    assert versions_read == [1]
    for subdir in ("arrivals/pieces/version=1", "spells/000000000001-changes"):
        assert spark.read.parquet(str(out_dir / subdir)).count() == 5_000


@pytest.mark.parametrize(
    "after_marking", [False, True], ids=["stop_before_commit", "stop_after_commit"]
)
def test_late_sighting_merges_spells_exactly_once_across_restart(
    spark, tmp_path, monkeypatch, after_marking
):
    history = [
        make_sighting(1, "joined", 0 * MAX_GAP, 2**63 - 2),
        make_sighting(2, "joined", 2 * MAX_GAP),
        make_sighting(3, "apart", 0 * MAX_GAP, -5),
        make_sighting(4, "apart", 2 * MAX_GAP + timedelta(microseconds=1), 900),
    ]
    inputs = Tables.create(tmp_path / "in", feed_listings=history)
    out_dir = tmp_path / "out"
    assert stream_on_sale_spells(spark, inputs.path, out_dir).count() == 4
    inputs.add_file(
        "feed_listings",
        [
            history[0],
            make_sighting(5, "joined", MAX_GAP, 2**63 - 1),
            make_sighting(6, "apart", MAX_GAP, 0),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_commit_failure(patch, lambda path: "/spells/" in path, after_marking)
        stream_on_sale_spells(spark, inputs.path, out_dir)
    inputs.add_file("feed_listings", [make_sighting(7, "joined", 3 * MAX_GAP)])

    spells_df = stream_on_sale_spells(spark, inputs.path, out_dir).orderBy(
        "link", "first_seen"
    )
    assert [
        (row.link, row.sightings, row.low_price) for row in spells_df.collect()
    ] == [("apart", 2, None), ("apart", 1, 900), ("joined", 4, 2**63 - 2)]


def test_empty_input_produces_no_spells(spark, tmp_path):
    (tmp_path / "feed_listings.parquet").mkdir()
    assert stream_on_sale_spells(spark, str(tmp_path)).isEmpty()


def test_sessionization_uses_state_store_without_pandas_udfs(spark, tmp_path, capsys):
    schema = "link string, first_seen timestamp, last_seen timestamp, sightings bigint, low_price bigint"
    sessionize_stream(
        spark.readStream.schema(schema).parquet(str(tmp_path)), 240
    ).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
