"""Synthetic test data and pure Python reference implementations for several operators."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.brute_merge import find_connected_components
from tests.support.compare import collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "marker",
        "version",
        "digest",
        "start",
        "end",
        "kept",
        "n_words",
        "component_id",
        "leaks",
        "leaky_id",
    ),
    *(
        "findings",
        "notices",
        "directory",
        "own",
        "content",
        "original",
        "word",
        "rate",
        "row",
        "copies",
        "domain",
    ),
    *("total", "before", "part", "planned_id", "_salt", "a.b"),
    *(
        "vector",
        "bucket",
        "form",
        "root",
        "term",
        "terms",
        "member_of",
        "key0",
        "fingerprint",
        "phrase",
        "range",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two",
    "one two",
    "one two three",
    "Été 😀 ÉTÉ\x00   ß\x1c\x85 end",
    "x" * 200 + " y z",
    "x" * 199 + "w y z",
    "a a a a a a a a",
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate random text in which a third of the words are stop words and phrases rarely repeat."""
    rng = Random(str(seed))
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if index % 3 == 0
            else "".join(rng.choices("bcdglmnprsaeiou", k=6))
        )
        for index in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        ),
    )


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> dict[int | None, dict]:
    rows = collect_rows(df)
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_set(words: list[str], width: int) -> frozenset[tuple[str, ...]]:
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets: dict[object, frozenset], threshold: str) -> list[tuple]:
    """Return all key pairs whose sets share a shingle and have a Jaccard similarity of at least ``threshold``."""
    inverted_index = defaultdict(list)
    for key, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(key)
    candidates = {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }
    return [
        (a, b)
        for a, b in candidates
        if len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]


def compute_component_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    return {
        node: min(members)
        for node, members in find_connected_components(nodes, edges).items()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
