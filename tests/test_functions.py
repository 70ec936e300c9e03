"""Example-based and property-based tests for column expressions."""

import string
from urllib.parse import unquote

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.functions import listing, numbers, text
from forecourt.functions.markup import extract_fields
from forecourt.sources.sites import SITE_A
from tests.support import brute_cards, brute_merge
from tests.support.compare import collect_rows

# Each example triggers a Spark job, so generate a whole column of values per example.
few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def string_column_strategy(tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=14).map("".join),
        min_size=150,
        max_size=150,
    )


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [
        row["result"]
        for row in collect_rows(df.select(expression(col("value")).alias("result")))
    ]


CHARACTERS = [
    *"aZ9_ ,/|-'.\t\n\x1c\x85\xa0éÉßİΣﬁ½™Ｍ東🚗¨",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{IDEOGRAPHIC SPACE}",
]
MARKUP = [
    *(
        '<div class="result-item">',
        "<div>",
        "</div>",
        '<div class="proximity">',
        "<span class=proximity-text>",
        "</span>",
    ),
    *(
        "<B CLASS='kms title-with-trim'>",
        "</b>",
        '<a class="inner-link" href="?a&amp;b>">',
        "</a>",
        "<br>",
        "<p/>",
    ),
    *("<!-- <b> -->", "<script>'</div>'</script>", " x ", "&nbsp;", "&eacute;", " < "),
]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            numbers.clean_amounts,
            {
                "$18,995.00": 1899500,
                "-$500": 500,
                "0 km": 0,
                "Call": None,
                "": None,
                "9" * 19: None,
            },
        ),
        (
            numbers.clean_integers,
            {"-$500": -500, "007": 7, "9.5": 95, "12-3": None, "-": None, "--5": None},
        ),
        (
            numbers.coerce_numeric,
            {
                " 12 ": 12.0,
                "-.5e1": -5.0,
                "1,200": None,
                "NaN": None,
                "12d": None,
                "\t1": None,
            },
        ),
        (
            listing.classify_deal_tags,
            {
                "Good, not great": "Great",
                "Discover": "Overpriced",
                "": "Unknown",
                None: "Unknown",
            },
        ),
        (
            listing.location_from_link,
            {
                "/a/b/m/old%20town/om/1/": "old town, om",
                "/a/b/m/t/om/1": "m, t",
                "/a/b/1/": None,
            },
        ),
        (
            lambda location: listing.canonical_location(location, ","),
            {"belwick-sur-lac, br": "Belwick-Sur-Lac, Br"},
        ),
    ],
)
def test_known_values(spark, expression, cases):
    assert evaluate(spark, expression, cases) == list(cases.values())


@few_examples
@given(string_column_strategy(CHARACTERS))
def test_text_is_trimmed_and_normalized(spark, values):
    assert evaluate(spark, text.normalize_text, values) == list(
        map(brute_merge.tidy_text, values)
    )


@few_examples
@given(string_column_strategy(CHARACTERS))
def test_locations_are_normalized(spark, values):
    # Sigma has two lowercase forms, and either is valid before punctuation.
    actual = evaluate(spark, listing.canonical_location, values)
    expected = list(map(brute_merge.tidy_place, values))
    assert repr(actual).replace("ς", "σ") == repr(expected).replace("ς", "σ")


@few_examples
@given(string_column_strategy(CHARACTERS))
def test_title_keys(spark, values):
    expected = [
        brute_merge.add_dedup_keys({"title": value, "year": 0, "price": 0})["title_key"]
        for value in values
    ]
    assert evaluate(spark, listing.title_key, values) == expected


@few_examples
@given(string_column_strategy([*"0-9.$ ", "922337203685477580"]))
def test_integer_parsing(spark, values):
    expected = [
        brute_merge.parse_integer(value, string.digits + "-") for value in values
    ]
    assert evaluate(spark, numbers.clean_integers, values) == expected


@few_examples
@given(
    string_column_strategy([*"%+é 2-", "%C3", "%A9", "%ff", "%E2%82", "%25", "%F0%9F"])
)
def test_percent_decoding(spark, values):
    assert evaluate(spark, text.percent_decode, values) == list(map(unquote, values))


@few_examples
@given(string_column_strategy(MARKUP))
def test_cards_from_malformed_html_match_reference_parser(spark, fragments):
    pages = [MARKUP[0] + fragment for fragment in fragments]
    actual = evaluate(
        spark,
        lambda html: extract_fields(html, {"cards": SITE_A.cards})["cards"],
        pages,
    )
    indexed_cards = [
        [{"pos": pos, **card} for pos, card in enumerate(cards)] for cards in actual
    ]
    assert indexed_cards == [brute_cards.parse_cards(page, "a") for page in pages]


def test_truncated_html_preserves_preceding_text(spark):
    # Synthetic truncated and adversarial HTML suffixes.
    suffixes = [
        "",
        "<b",
        '<a href="x>y',
        "<!-- z",
        "<script>z",
        "</",
        "<a" * 50_000,
        "<i>" * 50_000 + "</u>" * 50_000,
    ]
    pages = [
        f'<div class="result-item"><p class="kms">5 km{suffix}' for suffix in suffixes
    ]
    actual = evaluate(
        spark,
        lambda html: extract_fields(html, {"cards": SITE_A.cards})["cards"]["mileage"],
        pages,
    )
    assert actual == [["5 km"]] * len(pages)
