"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.license_texts import NEGATION_WORDS, TEMPLATES, VARIANT_KEYWORDS
from forecourt.llm.words import (
    RaggedArray,
    hash_normalized_tokens,
    combine,
    concat_ranges,
    iter_segments,
    shingles,
    sorted_unique,
    text_or_empty,
)
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize, releases_scratch

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*|\.lesser)?(\.(txt|md|rst))?\z"
)

_ANCHOR_WORDS = 3
# Build candidate passages both without gaps between anchor phrases and with gaps that allow for a name or a date.
_GAPS = (0, 12)
_FILTER_SLOTS = 1 << 18
# A sentence may end at any newline. It starts after a full stop or a line without words, or at a capitalised line.
_SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n")
_SENTENCE_START = re.compile(
    r"(?<=[.!?])\s|\n(?=[^\w\n]*+(?:\n|[A-Z][a-z]))|(?<![A-Z\r])\r?\n(?=\W*+[A-Z])"
)
_PARAGRAPH_END = re.compile(r"\n[^\w\n]*+\n")
_NOTICES_TYPE = pa.list_(
    pa.struct({"license": pa.string(), "similarity": pa.float64()})
)


@releases_scratch
def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the ``license`` of each row of ``doc_id``, ``path`` and ``text``, using (licence, template text) pairs.

    Passages of whole sentences that share phrases with the templates are extracted from anywhere in a text, and scored
    against each template by the cosine similarity of their unigram and bigram TF-IDF vectors. A template matches if it
    reaches the ``threshold``, and if the passage has at least that fraction of its ``VARIANT_KEYWORDS`` and negated
    words and no others. ``notices`` lists the licences that are the best match for some passage, ordered by
    descending similarity and then by name.

    A licence file is matched on its full text, falling back to its title. Its passages are used only if all of them
    match, since the text of one licence often quotes or names others.

    ``origin`` records the source of the licence. It is ``header`` for a file's best notice and ``license_file``
    for a file named like LICENSE or COPYING, whose licence is ``NOASSERTION`` if no template matches. For other files
    the licence is ``inherited`` from the nearest directory with a licence file, or null if there is none. If a
    directory has several licence files, the most similar is used, with ties broken by the lowest id.
    ``license_doc_id`` and ``similarity`` refer to the file that determined the licence.

    Paths are split on slashes, and empty and ``.`` parts are skipped. A row with a null path neither inherits nor
    propagates a licence, and null text is treated as empty. Duplicate rows and null ids are preserved, empty input
    gives empty output, and other columns are ignored.
    """
    matcher = _LicenseMatcher(templates, threshold)

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def detect_notices(texts: pa.Array, license_file_flags: pa.Array) -> pa.Array:
        return pa.array(
            list(matcher.notices(texts, license_file_flags.fill_null(False))),
            _NOTICES_TYPE,
        )

    path = col("path").cast("string")
    best_notice = get("notices", 0)
    is_license_file = path.rlike(LICENSE_FILE_PATTERN)
    scanned = materialize(
        files.select(
            "doc_id",
            path,
            detect_notices(text_or_empty(), is_license_file).alias("notices"),
        )
    )
    direct_license = struct(
        coalesce(best_notice["license"], lit(UNRECOGNISED)).alias("license"),
        when(is_license_file, "license_file").otherwise("header").alias("origin"),
        col("doc_id").alias("license_doc_id"),
        best_notice["similarity"].alias("similarity"),
    )
    direct_license = when(is_license_file | best_notice.isNotNull(), direct_license)
    annotated = scanned.withColumns(
        {"own": direct_license, "directory": _directory(path)}
    )
    inherited = _resolve_inherited_licenses(
        annotated.where(col("own").isNull()), annotated.where(is_license_file)
    )
    resolved = lookup_join(annotated, inherited, ["directory"]).withColumn(
        "decision", coalesce("own", "inherited")
    )
    return resolved.select("doc_id", "path", "decision.*", "notices")


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Read a folder of licence texts as templates, each named after its file without the ``.txt`` extension."""
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return [
        tuple(row)
        for row in spark.read.text(str(folder), wholetext=True)
        .select(name, "value")
        .collect()
    ]


def _directory(path: Column) -> Column:
    parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    return F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))


def _resolve_inherited_licenses(
    unresolved_files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Map each unresolved directory to the licence of its nearest ancestor with a licence file, including itself."""
    rank = struct(-zeroifnull("own.similarity"), "doc_id", "own.license")
    best_license = min_by("own", rank).withField("origin", lit("inherited"))
    directory_licenses = license_files.groupBy(col("directory").alias("ancestor")).agg(
        best_license.alias("inherited")
    )
    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directory_ancestors = (
        unresolved_files.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest = max_by("inherited", size("ancestor")).alias("inherited")
    return (
        lookup_join(directory_ancestors, directory_licenses, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(nearest)
    )


class _LicenseMatcher:
    """Inverted index of the templates' L2-normalised TF-IDF vectors, mapping each term to its templates and weights."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        if not templates:
            raise ValueError("At least one licence template is needed.")
        self._licenses, texts = zip(*sorted(templates))
        self._threshold = threshold
        words = hash_normalized_tokens(pa.array(texts))
        self._anchors = sorted_unique(shingles(words, _ANCHOR_WORDS).values)
        terms, frequencies = zip(
            *(_term_frequencies(words[row]) for row in range(len(words)))
        )
        template_ids = np.repeat(
            np.arange(len(terms)), [len(template_terms) for template_terms in terms]
        )
        self._terms, codes, self._uses = np.unique(
            np.concatenate(terms), return_inverse=True, return_counts=True
        )
        weights = np.concatenate(frequencies) * self._idf(self._uses[codes])
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        term_order = np.argsort(codes)
        self._starts = np.cumsum(self._uses) - self._uses
        self._owners = template_ids[term_order]
        self._weights = weights[term_order]
        self._may_be_anchor = np.zeros(_FILTER_SLOTS, np.bool_)
        self._may_be_anchor[_filter_slots(self._anchors)] = True
        variants = hash_normalized_tokens(pa.array(VARIANT_KEYWORDS))
        self._variants = frozenset(
            int(_terms(variants[row])[-1]) for row in range(len(variants))
        )
        self._denials = hash_normalized_tokens(pa.array(NEGATION_WORDS)).values
        self._stances = [self._stance(words[row]) for row in range(len(words))]

    def notices(
        self, texts: pa.Array, license_file_flags: pa.Array
    ) -> Iterator[list[tuple[str, float]]]:
        for segment in iter_segments(
            [pa.record_batch({"text": texts, "is_license_file": license_file_flags})]
        ):
            words = hash_normalized_tokens(segment["text"])
            phrases = shingles(words, _ANCHOR_WORDS)
            positions = np.flatnonzero(
                self._may_be_anchor[_filter_slots(phrases.values)]
            )
            positions = positions[np.isin(phrases.values[positions], self._anchors)]
            anchors = RaggedArray(
                positions, np.searchsorted(positions, phrases.offsets)
            )
            results = [[]] * len(words)
            for row in np.flatnonzero(anchors.sizes()):
                text = (
                    segment["text"][row]
                    .as_buffer()
                    .to_pybytes()
                    .decode(errors="replace")
                )
                is_license_file = segment["is_license_file"][row].as_py()
                results[row] = self._notices_of(
                    text,
                    words[row],
                    anchors[row] - phrases.offsets[row],
                    is_license_file,
                )
            yield from results

    def _notices_of(
        self, text: str, words: np.ndarray, anchors: np.ndarray, is_license_file: bool
    ) -> list[tuple[str, float]]:
        if is_license_file:
            title_end = next(
                end for end in _boundary_word_offsets(_PARAGRAPH_END, text) if end
            )
            if notice := self._fit(words) or self._fit(words[:title_end]):
                return [notice]
        matches = {
            (start, end): match
            for start, end in _find_candidate_passages(text, anchors)
            if (match := self._fit(words[start:end]))
        }
        if is_license_file and not all(
            any(start <= anchor < end for start, end in matches) for anchor in anchors
        ):
            return []
        return sorted(
            dict(sorted(matches.values())).items(),
            key=lambda notice: (-notice[1], notice[0]),
        )

    def _fit(self, words: np.ndarray) -> tuple[str, float] | None:
        terms, frequencies = _term_frequencies(words)
        codes = np.minimum(np.searchsorted(self._terms, terms), len(self._terms) - 1)
        doc_frequencies = self._uses[codes] * (self._terms[codes] == terms)
        weights = frequencies * self._idf(doc_frequencies)
        postings = concat_ranges(self._starts[codes], doc_frequencies)
        products = np.repeat(weights, doc_frequencies) * self._weights[postings]
        similarities = np.bincount(
            self._owners[postings], products, len(self._licenses)
        ) / np.linalg.norm(weights)
        key_terms = self._stance(words)
        similarities = similarities.round(9)
        for template_id in np.argsort(-similarities, kind="stable")[
            : np.count_nonzero(similarities >= self._threshold)
        ]:
            if key_terms <= self._stances[template_id] and len(
                key_terms
            ) >= self._threshold * len(self._stances[template_id]):
                return self._licenses[template_id], similarities[template_id]
        return None

    def _stance(self, words: np.ndarray) -> frozenset[int]:
        """Return the variant keywords and negation bigrams, which change what otherwise similar texts grant."""
        negations = combine(words[:-1], words[1:])[np.isin(words[:-1], self._denials)]
        return self._variants.intersection(_terms(words).tolist()).union(
            negations.tolist()
        )

    def _idf(self, doc_frequencies: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + len(self._licenses)) / (1 + doc_frequencies))


def _find_candidate_passages(text: str, anchors: np.ndarray) -> set[tuple[int, int]]:
    """Return the word range of each run of template phrases, expanded to sentence boundaries."""
    starts = _boundary_word_offsets(_SENTENCE_START, text)
    ends = _boundary_word_offsets(_SENTENCE_END, text)
    span_starts = starts[np.searchsorted(starts, anchors, "right") - 1]
    span_ends = ends[np.searchsorted(ends[:-1], anchors + _ANCHOR_WORDS)]
    splits_per_gap = (
        np.flatnonzero(np.diff(anchors) > _ANCHOR_WORDS + gap) for gap in _GAPS
    )
    return {
        passage
        for splits in splits_per_gap
        for passage in zip(
            span_starts[np.append(0, splits + 1)], span_ends[np.append(splits, -1)]
        )
    }


def _boundary_word_offsets(pattern: re.Pattern, text: str) -> np.ndarray:
    """Return the word offset of each match, preceded by 0 and followed by the total word count."""
    return hash_normalized_tokens(pa.array(pattern.split(text))).offsets


def _terms(words: np.ndarray) -> np.ndarray:
    return np.concatenate([words, combine(words[:-1], words[1:])])


def _term_frequencies(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms, counts = np.unique(_terms(words), return_counts=True)
    return terms, 1 + np.log(counts)


def _filter_slots(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) & (_FILTER_SLOTS - 1)
