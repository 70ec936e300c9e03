import json

import pytest
from forecourt.plans import cards
from forecourt.sources.tables import read_table
from tests.support import brute_cards, brute_merge
from tests.support.compare import assert_same_rows


def read_envelopes(output_dir):
    """Read each search's JSON envelope, parsing objects as lists of pairs so comparisons check key order."""
    files = list(output_dir.glob("search_id=*/*.txt"))
    envelopes = {
        int(file.parent.name.split("=")[1]): json.loads(
            file.read_bytes(), object_pairs_hook=list
        )
        for file in files
    }
    assert len(envelopes) == len(files)
    return envelopes


def expected_manifest(tables):
    for search in brute_cards.get_searches_with_counts(tables):
        for page_no in range(1, search["total_pages"] + 1):
            urls = {
                "a": f"https://lot-a.example/cars/{search['brand']}/?rcp=100&rcs={100 * (page_no - 1)}",
                "b": f"https://lot-b.example/cars/{search['location']}/{search['brand']}/page-{page_no}/?view=list",
            }
            yield {
                "search_id": search["search_id"],
                "page_no": page_no,
                "url": urls[search["layout"]],
            }


def expected_normalized_cards(tables, layout):
    catalog = tables.rows("model_catalog")
    sorted_cards = sorted(
        tables.rows(f"cards_{layout}"),
        key=lambda card: (card["seen_at"], card["card_id"]),
    )
    return [
        {
            **brute_cards.normalize_card(card, layout, catalog),
            "source": f"lot-{layout}.example",
        }
        for card in sorted_cards
    ]


@pytest.mark.parametrize(
    ("layout", "job"), [("a", cards.type_cards_a), ("b", cards.type_cards_b)]
)
def test_normalized_cards_match_reference(spark, tables, layout, job):
    assert_same_rows(job(spark, tables.path), expected_normalized_cards(tables, layout))


def test_merge_cards_deduplicates_across_sites_preferring_site_a(spark, tables):
    expected = brute_merge.deduplicate_listings(
        map(
            brute_merge.cleaned,
            expected_normalized_cards(tables, "a")
            + expected_normalized_cards(tables, "b"),
        )
    )
    assert_same_rows(cards.merge_cards(spark, tables.path), expected)
