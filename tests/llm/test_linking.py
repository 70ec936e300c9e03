"""Tests for clustering near-duplicates into connected components without counting links."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from forecourt.llm import linking
from forecourt.llm.jaccard import jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    compute_component_ids,
    generate_text,
    shingle_set,
    find_similar_pairs,
    words_of,
)

PACK_SETS = 8
THRESHOLD = Fraction(4, 5)


@pytest.fixture
def verified_tiles(monkeypatch):
    """Record the number of tiles verified in each pass."""
    tile_counts = []
    original_verify = linking._verify_tiles

    def verify_tiles_spy(packed, tiles, threshold):
        tile_counts.append(tiles.count())
        return original_verify(packed, tiles, threshold)

    monkeypatch.setattr(linking, "_verify_tiles", verify_tiles_spy)
    return tile_counts


def make_near_duplicates(text, count):
    return [f"{text} signed{i}" for i in range(count)]


def collect_component_ids(spark, texts):
    components_df = jaccard_join(
        create_documents_df(spark, enumerate(texts)),
        pack_sets=PACK_SETS,
        count_links=False,
    )
    assert components_df.columns == ["doc_id", "n_shingles", "component_id"]
    return {
        doc_id: row["component_id"]
        for doc_id, row in collect_by_id(components_df).items()
    }


def test_large_cluster_verifies_one_tile_per_pack(spark, verified_tiles):
    texts = make_near_duplicates(generate_text("crowd", 60), 100 * PACK_SETS)
    assert set(collect_component_ids(spark, texts).values()) == {0}
    assert sum(verified_tiles) == 100


def test_small_cluster_is_verified_in_one_pass(spark, verified_tiles):
    texts = make_near_duplicates(generate_text("few", 60), 3 * PACK_SETS)
    assert set(collect_component_ids(spark, texts).values()) == {0}
    assert verified_tiles == [6]


def test_finds_links_between_clusters_and_to_outliers(spark, verified_tiles):
    words = generate_text("drift", 140).split()

    def window(start):
        return " ".join(words[start : start + 100])

    # Windows match at offsets up to ten words apart, so those at 0 and 24 connect only through the link from 7 to 17.
    texts = [
        *make_near_duplicates(window(0), 90),
        *make_near_duplicates(window(24), 40),
        window(7),
        window(17),
        window(31),
    ]
    texts += [
        apply_random_edits(generate_text("loose", 100), seed, seed % 4)
        for seed in range(150)
    ]
    texts += [
        *make_near_duplicates(generate_text("apart", 100), 30),
        *[window(0)] * 3,
        *(text and text.lower() for text in EDGE_CASE_TEXTS),
    ]
    shingle_sets = {
        doc_id: shingle_set(words_of(text), 5) for doc_id, text in enumerate(texts)
    }

    components = collect_component_ids(spark, texts)

    assert components == compute_component_ids(
        shingle_sets, find_similar_pairs(shingle_sets, "0.8")
    )
    assert components[129] == 0 and len(verified_tiles) == 2


def create_single_token_packs(spark, set_specs):
    """Create packed sets that share one signature token from (pack ID, cluster ID, shingle count) tuples."""
    rows = [
        (pack, cluster, 1, [7], bytes(8 * size)) for pack, cluster, size in set_specs
    ]
    schema = "pack bigint, crowd binary, matches int, signature array<bigint>, shingles binary"
    return spark.createDataFrame(rows, schema)


def collect_tile_bounds(packed_df):
    return sorted(
        (tile.low, tile.high)
        for tile in linking._build_candidate_tiles(packed_df, THRESHOLD).collect()
    )


@pytest.mark.parametrize("packs_per_cell", [1, 256])
def test_candidate_tiles_exclude_pack_pairs_in_the_same_cluster(
    spark, monkeypatch, packs_per_cell
):
    monkeypatch.setattr(linking, "_PACKS_PER_CELL", packs_per_cell)
    clusters = {1: b"a", 2: b"a", 3: b"b", 4: None, 5: b"b", 6: None}
    packed_df = create_single_token_packs(
        spark, [(pack, cluster, 10) for pack, cluster in clusters.items()] * 2
    )
    pairs = [(low, high) for low in clusters for high in clusters if low <= high]
    expected = [
        (low, high)
        for low, high in pairs
        if clusters[low] is None or clusters[low] != clusters[high]
    ]
    assert collect_tile_bounds(packed_df) == expected


def test_length_filter_prunes_candidate_tiles(spark):
    sizes = [(1, 79), (2, 80), (3, 100), (4, 125), (4, 900), (5, 2000)]
    packed_df = create_single_token_packs(
        spark, [(pack, None, size) for pack, size in sizes]
    )
    assert collect_tile_bounds(packed_df) == [(1, 2), (2, 3), (3, 4), (4, 4)]


def test_hot_token_join_emits_each_pack_pair_once_without_skew(spark, monkeypatch):
    monkeypatch.setattr(linking, "_PACKS_PER_CELL", 20)
    pack_pairs_df = linking._join_packs_on_tokens(
        create_single_token_packs(spark, [(pack, None, 10) for pack in range(300)]),
        THRESHOLD,
    )
    partition_counts_df = (
        pack_pairs_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 300 * 299 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_expensive_tiles_are_assigned_to_different_tasks(spark):
    tiles_df = spark.range(64, numPartitions=1).withColumn(
        "cost", when(col("id") % 8 == 0, 1000).otherwise(1)
    )
    expensive_tiles_df = linking._assign_tasks_by_cost(tiles_df, 8).filter(
        "cost = 1000"
    )
    assert sorted(tile.task for tile in expensive_tiles_df.collect()) == list(range(8))
