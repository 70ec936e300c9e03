import re
from itertools import groupby

import pytest
from pyspark.sql.functions import xxhash64
from forecourt.llm.counting import DocumentBlocks
from forecourt.llm.passages import MAX_HASHES, remove_repeated_passages, tune_bands
from forecourt.llm.verbatim import find_verbatim_repeats
from forecourt.llm.words import PIECE_VALUES, select_id_and_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_words,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    compute_component_ids,
    generate_text,
    shingle_set,
    find_similar_pairs,
)
from tests.support.compare import assert_same_rows


def brute_force_duplicate_positions(texts, min_words=50):
    """Return the character positions to remove from each text by comparing all paragraphs and all windows."""
    lines = {
        (doc_id, line.span()): words
        for doc_id, text in sorted(texts.items())
        for line in re.finditer(r"[^\n]*\n?", text)
        if (words := tokenize_words(line[0]))
    }
    component_ids = compute_component_ids(
        lines,
        find_similar_pairs(
            {key: shingle_set(words, 5) for key, words in lines.items()}, "0.8"
        ),
    )
    removed = {doc_id: set() for doc_id in texts}
    first_doc_ids = {}
    for (doc_id, is_duplicate), run in groupby(
        lines, lambda key: (key[0], component_ids[key][0] != key[0])
    ):
        run = list(run)
        if is_duplicate and sum(len(lines[key]) for key in run) >= min_words:
            removed[doc_id].update(range(run[0][1][0], run[-1][1][1]))
    for doc_id, text in sorted(texts.items()):
        words = list(re.finditer(r"([^ \t-\r]+) *", text))
        for start in range(len(words) - min_words + 1):
            window = words[start : start + min_words]
            if (
                first_doc_ids.setdefault(
                    hash(tuple(word[1] for word in window)), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(window[0].start(), window[-1].end()))
    return removed


def assert_positions_removed(result, texts, positions):
    for doc_id, row in collect_by_id(result).items():
        assert {
            offset
            for span in row["removed"]
            for offset in range(span["start"], span["end"])
        } == positions[doc_id]
        assert row["text"] == "".join(
            char
            for offset, char in enumerate(texts[doc_id])
            if offset not in positions[doc_id]
        )
        assert row["n_removed_chars"] == len(positions[doc_id])


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.999), (0.5, 0.99), (0.95, 0.9999), (1, 0.9)]
)
def test_lsh_bands_reach_target_recall_at_threshold(threshold, recall):
    bands, rows_per_band = tune_bands(threshold, recall)
    assert (
        1 - (1 - threshold**rows_per_band) ** bands >= recall
        and rows_per_band > 1
        and bands * rows_per_band <= MAX_HASHES
    )


@pytest.mark.parametrize("min_words", [9, 50])
def test_verbatim_spans_use_code_point_offsets_and_can_cross_chunks(spark, min_words):
    passage = f"{generate_text('passage', 60)} Été  "
    prefix = f"😀 é {generate_text('lead', PIECE_VALUES - 30)} ß "
    docs = select_id_and_text(
        create_documents_df(
            spark, [(1, f"{passage}first"), (2, f"{prefix}{passage}second")]
        )
    )
    spans = find_verbatim_repeats(
        DocumentBlocks(docs.withColumn("version", xxhash64("text"))), min_words
    ).drop("version")
    assert_same_rows(
        spans,
        [
            {
                "doc_id": 2,
                "start": len(prefix),
                "end": len(prefix + passage),
                "first_doc_id": 1,
            }
        ],
    )


def test_lsh_alone_removes_exact_near_and_multiline_duplicates(spark):
    passage = generate_text("passage", 120)
    multiline_passage = "\n\n".join(generate_text(line, 9) for line in range(6))
    texts = {
        1: f"Home page\n{passage}\n{multiline_passage}",
        2: f"{generate_text(20, 30)}\n{passage.upper()}!\n{generate_text(21, 30)}",
        3: f"Été 😀\n{apply_random_edits(passage, 1, 1)}",
        4: f"{multiline_passage}\n{generate_text(40, 70)}",
        5: f"Home page\n{generate_text(50, 70)}\n{generate_text(50, 70)}\n{apply_random_edits(passage, 2, 30)}",
    }
    result = collect_by_id(
        remove_repeated_passages(
            create_documents_df(spark, texts.items()), inside_paragraphs=False
        )
    )
    expected_texts = texts | {
        2: f"{generate_text(20, 30)}\n{generate_text(21, 30)}",
        3: "Été 😀\n",
        4: generate_text(40, 70),
    }
    assert {doc_id: row["text"] for doc_id, row in result.items()} == expected_texts
    assert result[3]["removed"] == [
        {"start": 6, "end": len(texts[3]), "first_doc_id": 1, "found_by": "bands"}
    ]


def test_spans_report_detection_method_and_paragraph_threshold_is_inclusive(spark):
    words = [f"word{i}" for i in range(104)]
    texts = {
        1: " ".join(words),
        2: " ".join(words),
        3: f"{generate_text(3, 200)} {' '.join(words)} {generate_text(4, 200)}",
        # These contain 80 and 79 of the first text's 100 shingles. Changing the case prevents exact window matches.
        4: " ".join(words[:84]).upper(),
        5: " ".join(words[-83:]).title(),
    }
    result = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts.items()))
    )
    found_by = {
        doc_id: [span["found_by"] for span in row["removed"]]
        for doc_id, row in result.items()
    }
    assert found_by == {1: [], 2: ["both"], 3: ["windows"], 4: ["bands"], 5: []}


def test_near_duplicate_clusters_and_embedded_passages_match_brute_force(spark):
    texts = [
        f"{generate_text(seed, 20)}\n{apply_random_edits(generate_text('crowd', 90), seed, seed % 3)}"
        for seed in range(60)
    ]
    texts += [
        f"x{i} {generate_text(size, size)} y{i}z {generate_text((i, size), 80)}"
        for size in (49, 50, 75)
        for i in range(3)
    ]
    texts += [
        generate_text("long", 80_000),
        f"{generate_text('host', 99)} {' '.join(generate_text('long', 80_000).split()[-60:])}",
    ]
    texts = dict(enumerate(texts))
    assert_positions_removed(
        remove_repeated_passages(
            create_documents_df(spark, texts.items()), pack_sets=8
        ),
        texts,
        brute_force_duplicate_positions(texts),
    )


def test_preserves_edge_case_rows_and_handles_duplicate_rows_consistently(spark):
    passage = generate_text("passage", 60)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (100, passage),
        (100, passage),
        (100, f"{passage} more"),
        (None, passage),
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, [*unchanged_rows, (101, passage), (101, passage)])
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        create_documents_df(spark, [*unchanged_rows, (101, ""), (101, "")]),
    )
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
