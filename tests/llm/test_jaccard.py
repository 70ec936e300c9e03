from collections import Counter

import numpy as np
import pytest
from forecourt.llm.jaccard import (
    choose_prefix_overlap,
    drop_near_duplicates,
    jaccard_join,
)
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
from tests.support.compare import assert_same_rows


def brute_force_components(texts, width, threshold):
    shingle_sets = {
        doc_id: shingle_set(words_of((text or "").encode().lower().decode()), width)
        for doc_id, text in texts.items()
    }
    pairs = find_similar_pairs(shingle_sets, threshold)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    component_ids = compute_component_ids(shingle_sets, pairs)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_ids[doc_id],
            "n_links": link_counts[doc_id],
        }
        for doc_id in shingle_sets
    ]


def generate_near_duplicate_corpus():
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += [
        apply_random_edits(generate_text("crowd", 150), seed, seed % 5)
        for seed in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(size, size), seed, seed % 3)
        for size in range(3, 120, 6)
        for seed in range(4)
    ]
    texts += [
        f"{generate_text('boilerplate', 90)} {generate_text(size, size)}"
        for size in range(30)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 4)
    ]
    texts += [
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), 1, 300),
    ]
    return {(i * 7919) % 1000 - 500: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("width", "threshold", "pack_sets"),
    [(3, "0.9", 512), (5, "0.8", 8), (1, "0.5", 16), (2, "1", 4)],
)
def test_join_matches_brute_force_regardless_of_pack_size(
    spark, width, threshold, pack_sets
):
    texts = generate_near_duplicate_corpus()
    result = jaccard_join(
        create_documents_df(spark, texts.items()), width, float(threshold), pack_sets
    )
    assert_same_rows(result, brute_force_components(texts, width, threshold))


def test_duplicate_id_returns_one_row_per_distinct_text(spark):
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(1, 30)),
        (2, generate_text(2, 40)),
        (2, generate_text(2, 40)),
    ]
    assert sorted(jaccard_join(create_documents_df(spark, rows)).collect()) == [
        (1, 26, 1, 1),
        (2, 26, 1, 1),
        (2, 36, 2, 0),
    ]


def test_similarity_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j".split()
    texts = [letters, letters[:9], [*letters[2:], "y"], [*letters[2:], "z"]]
    result = collect_by_id(
        jaccard_join(
            create_documents_df(spark, enumerate(map(" ".join, texts))), 1, 0.9
        )
    )
    assert [result[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 2, 3]


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    assert choose_prefix_overlap(np.full(1000, 3), spare=100) > 8
    assert choose_prefix_overlap(np.repeat([3, 1_000_000], [103, 897]), spare=100) == 3
    assert choose_prefix_overlap(np.array([2]), spare=0) == 1


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (2, text),
        (7, None),
        (8, None),
        (9, ""),
        (None, text),
        (4, generate_text(2, 60)),
    ]
    rows = [
        (5, apply_random_edits(text, 1, 1)),
        (3, text.upper()),
        *expected_rows,
        (2, text),
        (4, generate_text(2, 60)),
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        create_documents_df(spark, expected_rows),
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(create_documents_df(spark, []), threshold=0)
