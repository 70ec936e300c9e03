"""I-Match fingerprints with randomised lexicons, implemented with native Spark expressions.

The lexicon holds the terms whose inverse document frequency (IDF) is within a range, which excludes both stop words and
rare typos. A text's first signature is the hash of its sorted distinct terms in that lexicon, so it ignores word order,
case, punctuation, and out-of-lexicon terms. Each further signature does the same for a random subset of the lexicon,
and so is unaffected by edits outside that subset. The subsets get progressively smaller, which makes the fraction of
matching signatures fall gradually with the size of an edit, for both short and long texts.

A lexicon of typical size is sent to every task as a hash table, so texts are fingerprinted without being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    getbit,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from forecourt.llm.words import text_or_empty
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize

TERM_PATTERN = r"[a-z\p{L}\p{M}\p{N}]++"
# The hash table takes about 100 bytes per term. A larger lexicon is joined with the texts' terms instead.
MAX_TABLE_TERMS = 500_000

_TERMS_PER_BUCKET = 4
_SEPARATOR = "-"
_SAMPLING_RANGE = 1 << 40


@dataclass(frozen=True)
class IMatch:
    """I-Match fingerprinter, configured by an IDF range and the number of lexicons sampled from it.

    IDF is ``ln(documents / documents with the term)``. By default a term must occur in at most one document in five
    and at least one in 10,000. The upper bound limits the lexicon size to ``exp(max_idf)`` times the average number of
    distinct terms per document, regardless of corpus size.
    Lexicon ``i`` samples each term with probability ``thinning ** i``.
    """

    min_idf: float = 1.6
    max_idf: float = 9.2
    lexicons: int = 48
    thinning: float = 0.84

    def __post_init__(self) -> None:
        if not 1 <= self.lexicons <= 63:
            raise ValueError(
                "A term's lexicons are the bits of one number, so there are 1 to 63."
            )

    def fit_lexicon(self, docs: DataFrame) -> DataFrame:
        """Materialize each hashed ``term`` in the IDF range, with its ``idf`` and a ``member_of`` bitmask of lexicons.

        Every row counts as a document, even if it is a duplicate or its text is null or empty. The range is inclusive.
        """

        def append_membership_bit(mask: Column, lexicon: Column) -> Column:
            sample = pmod(xxhash64("term", lexicon), lit(_SAMPLING_RANGE))
            return mask * 2 + (
                sample < F.pow(lit(self.thinning), lexicon) * _SAMPLING_RANGE
            ).cast("bigint")

        member_of = aggregate(
            sequence(lit(self.lexicons - 1), lit(0)),
            lit(0).cast("bigint"),
            append_membership_bit,
        )
        return materialize(
            docs.select(explode_outer(_terms(text_or_empty())).alias("term"))
            .dropna()
            .groupBy(xxhash64("term").alias("term"))
            .agg(log(docs.count() / count("*")).alias("idf"))
            .filter(col("idf").between(self.min_idf, self.max_idf))
            .withColumn("member_of", member_of)
        )

    def fingerprints(
        self, docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keys``, ``text_sha256``, ``n_terms`` (in the lexicon) and ``fingerprint`` of each text.

        A fingerprint joins the signatures with hyphens; a subset with none of the text's terms has an empty signature.
        A text with no terms in the full lexicon gets one signature, of its exact content, so such texts do not all
        collide. The lexicon may be fitted on other documents.

        Null text is treated as empty, and null keys and duplicate rows are preserved. Texts are never truncated,
        empty input gives empty output, and other columns are ignored.
        """
        key_aliases = {f"key{i}": key for i, key in enumerate(keys)}
        texts = (
            docs.select(*keys, text_or_empty())
            .toDF(*key_aliases, "text")
            .withColumn("digest", sha2("text", 256))
        )

        # A term has one entry per lexicon that contains it. Sorting a text's entries groups them by lexicon.
        lexicon_ids = sequence(lit(0), lit(self.lexicons - 1))
        term_lexicon_ids = F.filter(
            lexicon_ids, lambda lexicon_id: getbit("member_of", lexicon_id) == 1
        )
        entries = transform(term_lexicon_ids, _lexicon_entry)
        with_entries = _with_lexicon_entries(
            texts, lexicon.select("term", entries.alias("entries"))
        )
        sentinels = [
            _lexicon_sentinel(lexicon_id) for lexicon_id in range(-1, self.lexicons)
        ]
        bounds = array(
            *(array_position("entries", sentinel).cast("int") for sentinel in sentinels)
        )
        sorted_entries = sort_array(flatten(concat("entries", lit([sentinels]))))
        with_bounds = with_entries.withColumn("entries", sorted_entries).withColumn(
            "bounds", bounds
        )

        def count_terms(lexicon_id: Column) -> Column:
            return get("bounds", lexicon_id) - get("bounds", lexicon_id + 1) - 1

        def compute_signature(lexicon_id: Column) -> Column:
            hashed = xxhash64(
                F.slice(
                    "entries",
                    get("bounds", lexicon_id + 1) + 1,
                    count_terms(lexicon_id),
                )
            )
            full_hash = when(count_terms(lexicon_id) > 0, hashed).otherwise(
                xxhash64("digest")
            )
            subset_signature = when(
                count_terms(lexicon_id) > 0, F.hex(shiftrightunsigned(hashed, 32))
            ).otherwise("")
            return when(lexicon_id == 0, F.hex(full_hash)).otherwise(subset_signature)

        return with_bounds.select(
            *(col(alias).alias(key) for alias, key in key_aliases.items()),
            col("digest").alias("text_sha256"),
            count_terms(lit(0)).cast("bigint").alias("n_terms"),
            lower(
                concat_ws(_SEPARATOR, transform(lexicon_ids, compute_signature))
            ).alias("fingerprint"),
        )


def signature_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching signatures, from 0 to 1, over the lexicons in which either text has a term."""

    def signatures_match(left: Column, right: Column) -> Column:
        return when((left != "") | (right != ""), left == right)

    comparisons = array_compact(
        zip_with(split(first, _SEPARATOR), split(second, _SEPARATOR), signatures_match)
    )
    return try_divide(
        array_size(array_remove(comparisons, False)), array_size(comparisons)
    )


def _with_lexicon_entries(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of the lexicon ``entries`` for its distinct terms."""
    lexicon_size = lexicon.count()
    if lexicon_size > MAX_TABLE_TERMS:
        return _join_lexicon_entries(texts, lexicon)
    n_buckets = lexicon_size // _TERMS_PER_BUCKET + 1

    def lookup_entries(term: Column) -> Column:
        return try_element_at(
            get("table", pmod(xxhash64(term), lit(n_buckets)).cast("int")),
            xxhash64(term),
        )

    hash_table = (
        lexicon.groupBy(pmod("term", lit(n_buckets)).alias("id"))
        .agg(collect_list(struct("term", "entries")).alias("pairs"))
        .join(texts.sparkSession.range(n_buckets), "id", "right")
        .agg(
            transform(
                sort_array(collect_list(struct("id", "pairs")))["pairs"],
                map_from_entries,
            )
        )
    )
    # Subqueries are not allowed inside a lambda. As a column that is used once, it is inlined, not copied to each row.
    entries = array_compact(transform(_terms(col("text")), lookup_entries))
    return (
        texts.withColumn("table", hash_table.scalar())
        .withColumn("entries", entries)
        .drop("text", "table")
    )


def _join_lexicon_entries(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    group_cols = texts.drop("text").columns
    is_first = zeroifnull("place") == 0
    terms = texts.select(
        *group_cols, posexplode_outer(_terms(col("text"))).alias("place", "term")
    )
    return (
        lookup_join(terms.withColumn("term", xxhash64("term")), lexicon, ["term"])
        .filter(col("entries").isNotNull() | is_first)
        .groupBy(*group_cols)
        .agg(collect_set("entries").alias("entries"), count_if(is_first).alias("rows"))
        .withColumn("rows", explode(sequence(lit(1), "rows")))
    )


def _terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _lexicon_entry(lexicon: Column) -> Column:
    """Encode a lexicon id and ``term`` as one integer. Spark sorts arrays much faster if they cannot contain nulls."""
    return coalesce(
        _lexicon_sentinel(lexicon) + shiftrightunsigned("term", 9) + 1, lit(0)
    )


def _lexicon_sentinel(lexicon: Column | int) -> Column | int:
    """Return the value just below a lexicon's entries. Small lexicons sort first, so most sentinels are found early."""
    return (63 - lexicon) * (1 << 56)
