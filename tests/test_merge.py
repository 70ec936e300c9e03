from collections import Counter
from itertools import combinations

from forecourt.plans import history, merge
from tests.support import brute_merge
from tests.support.awkward import START
from tests.support.brute_merge import (
    clean_records,
    deduplicate_by,
    deduplicate_listings,
)
from tests.support.compare import assert_same_rows, group_rows
from tests.support.tables import Tables


def expected_audit_records(tables):
    records = clean_records(tables)
    link_deduped = deduplicate_by(records, "link")
    by_link = {row["link"]: row for row in link_deduped if row["link"]}
    by_fingerprint = {
        row["fingerprint"]: row for row in deduplicate_by(link_deduped, "fingerprint")
    }
    for row in records:
        link_survivor = by_link.get(row["link"], row)
        final_survivor = by_fingerprint[link_survivor["fingerprint"]]
        if link_survivor is not row:
            audit_fields = {
                "verdict": "link_duplicate",
                "lost_to": link_survivor["record_id"],
            }
        elif final_survivor is not row:
            audit_fields = {
                "verdict": "fingerprint_duplicate",
                "lost_to": final_survivor["record_id"],
            }
        else:
            audit_fields = {"verdict": "kept", "lost_to": None}
        yield {**row, **audit_fields, "survivor_id": final_survivor["record_id"]}


def expected_clusters(tables):
    records = clean_records(tables)
    groups = [
        [row["record_id"] for row in rows]
        for key_column, required_column in (
            ("link", "link"),
            ("fingerprint", "title_key"),
        )
        for rows in group_rows(
            (row for row in records if row[required_column]), key_column
        ).values()
    ]
    links = {row["record_id"]: row["link"] for row in records}
    for cluster in set(brute_merge.find_connected_components(links, groups).values()):
        summary = {"cluster_id": min(cluster), "cluster_size": len(cluster)}
        summary["cluster_links"] = len({links[member] for member in cluster} - {None})
        yield from ({"record_id": member, **summary} for member in cluster)


def test_merge_writes_deduplicated_listings_by_brand_and_total_count(
    spark, tables, tmp_path
):
    expected = deduplicate_listings(clean_records(tables))
    assert_same_rows(merge.merge_listings(spark, tables.path, tmp_path), expected)
    assert spark.read.parquet(
        str(tmp_path / "summary")
    ).first().total_number_merged == len(expected)
    brand_partition_df = spark.read.parquet(
        str(tmp_path / "merged" / "brand_folder=velmora")
    )
    assert_same_rows(
        brand_partition_df, [row for row in expected if row["brand"] == "velmora"]
    )


def test_deduplicates_by_link_before_fingerprint(spark, tmp_path):
    ads = [
        ("A", "one"),
        ("B", "one"),
        ("B", "two"),
        ("C", "two"),
        (None, "three"),
        (None, "four"),
        (None, "three"),
    ]
    rows = [
        {
            "record_id": record_id,
            "source_rank": 0,
            "source": "s",
            "seen_at": START,
            "link": link,
            "title": title,
            "mileage_km": 0,
        }
        for record_id, (link, title) in enumerate(ads)
    ]
    merged_df = merge.merge_listings(
        spark,
        Tables.create(tmp_path, feed_listings=reversed(rows)).path,
        keep_zero_mileage=True,
    )
    assert sorted((row.record_id, row.mileage_km) for row in merged_df.collect()) == [
        (0, 0),
        (3, 0),
        (4, 0),
        (5, 0),
    ]


def test_fingerprints(spark, tables):
    expected = [{**row, "clean_title": row["title"]} for row in clean_records(tables)]
    assert_same_rows(merge.fingerprint_listings(spark, tables.path), expected)


def test_dedupe_by_link_keeps_every_listing_without_a_link(spark, tables):
    records = clean_records(tables)
    titles = {row["record_id"]: row["title"] for row in tables.rows("feed_listings")}
    link_counts = Counter(row["link"] for row in records if row["link"])
    expected = [
        {
            **row,
            "title": titles[row["record_id"]],
            "copies": link_counts.get(row["link"], 1),
        }
        for row in deduplicate_by(records, "link")
    ]
    assert_same_rows(merge.dedupe_by_link(spark, tables.path), expected)


def test_dedupe_by_fingerprint_counts_ads_per_fingerprint(spark, tables):
    groups = group_rows(
        deduplicate_by(clean_records(tables), "link"), "fingerprint"
    ).values()
    assert_same_rows(
        merge.dedupe_by_fingerprint(spark, tables.path),
        [{**rows[0], "ads": len(rows)} for rows in groups],
    )


def test_dedupe_audit_classifies_every_record(spark, tables, tmp_path):
    expected = list(expected_audit_records(tables))
    assert_same_rows(merge.dedupe_audit(spark, tables.path, tmp_path), expected)
    dropped_df = spark.read.parquet(str(tmp_path / "dropped")).select(
        "record_id", "source", "price", "verdict"
    )
    assert_same_rows(dropped_df, [row for row in expected if row["verdict"] != "kept"])


def test_merge_funnel(spark, tables):
    def group_by_source_and_brand(rows):
        return group_rows(
            (
                {**row, "brand": "Unknown" if row["brand"] is None else row["brand"]}
                for row in rows
            ),
            "source",
            "brand",
        )

    raw_groups = group_by_source_and_brand(tables.rows("feed_listings"))
    expected = []
    for key, rows in group_by_source_and_brand(expected_audit_records(tables)).items():
        verdict_counts = Counter(row["verdict"] for row in rows)
        complete_rows = [
            row
            for row in rows
            if row["mileage_km"] and None not in (row["price"], row["year"])
        ]
        counts = {
            "delivered": len(raw_groups[key]),
            "records": len(rows),
            "link_duplicates": verdict_counts["link_duplicate"],
            "fingerprint_duplicates": verdict_counts["fingerprint_duplicate"],
            "kept": verdict_counts["kept"],
            "trainable": sum(row["verdict"] == "kept" for row in complete_rows),
        }
        expected.append(rows[0] | counts)
    assert_same_rows(merge.merge_funnel(spark, tables.path), expected)


def test_fingerprint_collisions(spark, tables):
    expected = []
    for rows in group_rows(
        deduplicate_by(clean_records(tables), "link"), "fingerprint"
    ).values():
        mileages = {row["mileage_km"] for row in rows} - {None}
        if len(mileages) > 1:
            mileage_stats = {
                "mileages": len(mileages),
                "min_km": min(mileages),
                "max_km": max(mileages),
            }
            expected.append(
                {
                    **rows[0],
                    **mileage_stats,
                    "listings": len(rows),
                    "kept_id": rows[0]["record_id"],
                }
            )
    assert_same_rows(merge.fingerprint_collisions(spark, tables.path), expected)


def test_missed_duplicates_match_brute_force_search(spark, tables):
    priced_rows = [
        row
        for row in deduplicate_listings(clean_records(tables))
        if (row["price"] or 0) > 0
    ]
    expected = []
    for blocking_key, rows in group_rows(
        priced_rows, "brand", "model", "year", "mileage_km"
    ).items():
        for row in rows if None not in blocking_key else []:
            candidates = [
                (abs(other["price"] - row["price"]), other["record_id"], other)
                for other in rows
                if other is not row
            ]
            matches = [
                (gap, match_id, other)
                for gap, match_id, other in candidates
                if 20 * gap <= max(other["price"], row["price"])
            ]
            if matches:
                _, match_id, best_match = min(matches)
                gap, same_source = (
                    best_match["price"] - row["price"],
                    best_match["source"] == row["source"],
                )
                expected.append(
                    {
                        **row,
                        "twin_id": match_id,
                        "price_gap": gap,
                        "same_source": same_source,
                    }
                )
    assert expected
    assert_same_rows(merge.missed_duplicates(spark, tables.path), expected)


def test_duplicate_clusters(spark, tables):
    assert_same_rows(
        merge.duplicate_clusters(spark, tables.path), expected_clusters(tables)
    )


def test_source_overlap(spark, tables):
    fingerprints = {
        source: {row["fingerprint"] for row in rows if row["title_key"]}
        for (source,), rows in group_rows(clean_records(tables), "source").items()
    }
    expected = [
        {
            "source_1": first,
            "source_2": second,
            "stock_1": len(fingerprints[first]),
            "stock_2": len(fingerprints[second]),
            "shared": len(fingerprints[first] & fingerprints[second]),
            "jaccard": len(fingerprints[first] & fingerprints[second])
            / len(fingerprints[first] | fingerprints[second]),
        }
        for first, second in combinations(sorted(fingerprints), 2)
    ]
    assert_same_rows(merge.source_overlap(spark, tables.path), expected)


def test_canonical_locations(spark, tables):
    location_counts = Counter(
        row["province_city"]
        for row in tables.records("feed_listings")
        if row["province_city"] is not None
    )
    expected = [
        {"raw": raw, "canonical": brute_merge.tidy_place(raw), "records": count}
        for raw, count in location_counts.items()
    ]
    assert_same_rows(merge.canonical_locations(spark, tables.path), expected)


def test_price_gaps_between_sources(spark, tables):
    complete_rows = [
        row
        for row in sorted(
            clean_records(tables), key=lambda row: (row["seen_at"], row["record_id"])
        )
        if row["title_key"]
        and row["year"] is not None
        and min(row["mileage_km"] or 0, row["price"] or 0) > 0
    ]
    expected = []
    for rows in group_rows(complete_rows, "title_key", "year", "mileage_km").values():
        offers = sorted(
            (price, source)
            for source, price in {row["source"]: row["price"] for row in rows}.items()
        )
        if len(offers) > 1:
            prices = {
                "low_price": offers[0][0],
                "high_price": offers[-1][0],
                "cheapest_source": offers[0][1],
            }
            expected.append({**rows[0], "sources": len(offers), **prices})
    assert_same_rows(history.cross_source_price_gaps(spark, tables.path), expected)
