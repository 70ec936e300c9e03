"""Mine collocations from exact n-gram counts stored in weighted finite-state transducers.

1. Each task sorts the n-grams of a text shard, splits them at prefix range boundaries and builds a count
   transducer for each range. The language is the first symbol of every phrase.
2. Each range's transducers are merged by union, which sums their weights, and rare phrases are pruned. Boundaries may
   fall within the phrases of one language, word or word pair, so a hot prefix is spread across tasks.
3. Each candidate's subphrases are routed to their ranges, where their counts are looked up by composition.

With more than ``fan_out`` ranges, step 2 takes several shuffles: each task merges a bounded number of transducers and
splits the result into narrower ranges. This keeps transducers large, and no task has to read one from every shard.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_repeat,
    arrow_udf,
    call_function,
    col,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode,
    rand,
    regexp_extract_all,
    sequence,
    size,
    spark_partition_id,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.functions.numbers import log_bucket
from forecourt.llm.transducers import (
    NO_WORD,
    Transducer,
    prefix_change_mask,
    dictionary_encode_words,
    argsort_paths,
)
from forecourt.llm.words import iter_segments, encode_texts, text_or_empty, word_bounds
from forecourt.operators.grouping import (
    count_before,
    top_per_key,
    with_running_aggregates,
)
from forecourt.operators.joins import cogroup_in_tiles, lookup_join
from forecourt.session import setting, task_count
from forecourt.sources.storage import materialize, releases_scratch

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = BREAKS + b" \t"

_IS_WORD_BYTE = bytes(value not in SEPARATORS for value in range(256))
_IS_BREAK = bytes(value in BREAKS for value in range(256))
_SEGMENTS_PER_SHARD = 4
_SAMPLES_PER_RANGE = 64
# These two limits cap the broadcast size of the range boundaries. They only affect load balancing.
_MAX_RANGES = 1 << 21
_BOUNDARY_CHARS = 40
_PARTS_PER_TASK = 200_000
_BUCKETS_PER_LOG_UNIT = 16
_TRANSDUCERS_SCHEMA = pa.schema({"range": pa.int64(), "transducer": pa.binary()})
_COUNTS_SCHEMA = pa.schema({"phrase": pa.list_(pa.binary()), "a": pa.int64()})

Phrase = tuple[bytes, ...]


@releases_scratch
def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    limit: int = 2000,
    *,
    range_bytes: int = 6 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Return the top ``limit`` collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ASCII letters are lowercased; ``SEPARATORS`` delimit words and ``BREAKS`` delimit phrases. A candidate has
    2 to ``max_words`` words and occurs ``a >= min_count`` times among its language's ``n`` words. A split into
    subphrases with counts ``l`` and ``r`` scores ``SCORE_SCALE * a * a // (l * r)``. The lowest-scoring split is used,
    with ties going to the earliest. A candidate is dropped if a longer candidate containing it has at least
    ``covered_percent`` percent of its count. Ranking ties are broken by descending ``a``, then by phrase in byte order.

    Null text is treated as empty and a null ``lang`` as ``UNDETERMINED_LANGUAGE``. Duplicate rows are all counted,
    texts are never truncated, empty input gives an empty result, and other columns are ignored. ``range_bytes`` (the
    target bytes of text per prefix range) and ``fan_out`` do not affect the result.
    """
    if max_words < 2 or min_count < 1 or fan_out < 2:
        raise ValueError(
            "Phrases need two words and one occurrence, and a shuffle has to cut a range in two."
        )
    texts = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).fillna(UNDETERMINED_LANGUAGE, ["lang"])
    ranges = _PrefixRanges(
        docs.sparkSession.sparkContext.broadcast(
            _sample_range_boundaries(texts, range_bytes)
        ),
        fan_out,
    )
    transducers = materialize(
        _find_frequent_phrases(texts, ranges, max_words, min_count), free_shuffles=True
    )
    counts = materialize(
        transducers.mapInArrow(_decode_phrases, from_arrow_schema(_COUNTS_SCHEMA))
    )
    subphrases = materialize(
        _count_subphrases(counts.where(size("phrase") > 2), transducers, ranges)
    )

    # Checking one-word extensions is enough: no longer candidate containing the phrase can be more frequent.
    covered = subphrases.where(100 * col("a") >= covered_percent * col("count")).select(
        col("part").alias("phrase")
    )
    lang = col("phrase")[0].cast("string").alias("lang")
    phrase_text = array_join(
        F.slice("phrase", 2, max_words).cast("array<string>"), " "
    ).alias("phrase")
    scored = (
        _select_min_score_splits(subphrases)
        .join(covered.distinct(), "phrase", "anti")
        .select(lang, phrase_text, "a", "lowest.*")
    )
    top_phrases = _rank_top_phrases(materialize(scored), limit)
    word_totals = counts.where(size("phrase") == 1).select(lang, col("a").alias("n"))
    output_columns = [
        "lang",
        col("rank").cast("bigint"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
    return lookup_join(top_phrases, word_totals, ["lang"]).select(*output_columns)


@dataclass(frozen=True)
class _PrefixRanges:
    """Range partitioner for phrases.

    ``borders.value[i]`` is the exclusive upper bound of range ``i``. A span of ranges uses the ID of its first range.
    """

    borders: Broadcast[Sequence[Phrase]]
    fan_out: int

    def __len__(self) -> int:
        return len(self.borders.value) + 1

    def spans(self) -> list[int]:
        """Return the number of ranges a transducer covers at each shuffle stage, decreasing to one."""
        spans = [1]
        while spans[0] * self.fan_out < len(self):
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def cut(
        self,
        symbols: pa.Array,
        paths: np.ndarray,
        counts: np.ndarray,
        first_range: int,
        span: int,
    ) -> pa.Table:
        """Partition sorted phrases into one transducer per ``span`` ranges.

        The phrases must fall within ``fan_out`` such spans, starting at ``first_range``.
        """

        def decode_path(path: np.ndarray) -> Phrase:
            return tuple(
                symbols[label].as_py() for label in path.tolist() if label != NO_WORD
            )

        range_ids = range(
            first_range, min(first_range + span * self.fan_out, len(self)), span
        )
        split_points = [
            bisect_left(paths, self.borders.value[range_id - 1], key=decode_path)
            for range_id in range_ids[1:]
        ]
        transducers = {
            range_id: Transducer.of_sorted(
                symbols, paths[start:end], counts[start:end]
            ).to_bytes()
            for range_id, (start, end) in zip(
                range_ids, pairwise([0, *split_points, len(paths)])
            )
            if start < end
        }
        return pa.table(
            [list(transducers), list(transducers.values())], schema=_TRANSDUCERS_SCHEMA
        )


def _sample_range_boundaries(texts: DataFrame, range_bytes: int) -> list[Phrase]:
    """Sample phrases at random text offsets to find boundaries that split the sorted n-grams into balanced ranges."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_ranges = min(
        max(math.ceil(total_bytes / range_bytes), task_count(texts.sparkSession)),
        _MAX_RANGES,
    )
    expected_samples = octet_length("text") * (
        num_ranges * _SAMPLES_PER_RANGE / max(total_bytes, 1)
    )
    sample_slots = array_repeat(lit(0), floor(expected_samples + rand(0)).cast("int"))
    start = (rand(1) * F.length("text")).cast("int")
    snippets = transform(
        sample_slots, lambda _: substring("text", start, _BOUNDARY_CHARS)
    )
    lowercased = translate("snippet", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(f"(?<=\\s)[^{SEPARATORS.decode()}]+"), 0)
    samples = texts.select("lang", explode(snippets).alias("snippet")).select(
        lit(0).alias("corpus"),
        array_prepend(words, col("lang")).cast("array<binary>").alias("phrase"),
    )
    ranked = with_running_aggregates(
        materialize(samples.distinct()), ["corpus"], ["phrase"], place=count_before()
    )
    boundaries = ranked.where((col("place") + 1) % _SAMPLES_PER_RANGE == 0)
    return sorted(tuple(map(bytes, row.phrase)) for row in boundaries.collect())


def _find_frequent_phrases(
    texts: DataFrame, ranges: _PrefixRanges, max_words: int, min_count: int
) -> DataFrame:
    """Return one ``transducer`` per ``range``, containing the phrases that occur at least ``min_count`` times."""
    spans = ranges.spans()
    num_partitions = max(len(ranges), task_count(texts.sparkSession))

    def count_shard_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = iter_segments(batches)
        while shard := list(islice(segments, _SEGMENTS_PER_SHARD)):
            yield from ranges.cut(
                *_count_ngrams(pa.Table.from_batches(shard), max_words), 0, spans[0]
            ).to_batches()

    def shuffle_and_merge(transducers: DataFrame, span: int) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            merged = Transducer.union(
                [
                    Transducer.from_bytes(payload)
                    for payload in group["transducer"].to_pylist()
                ]
            )
            first_range = group["range"][0].as_py()
            if span > 1:
                return ranges.cut(
                    merged.symbols,
                    *merged.entries(),
                    first_range,
                    span // ranges.fan_out,
                )
            pruned = Transducer.of_sorted(merged.symbols, *merged.entries(min_count))
            return pa.table(
                [[first_range], [pruned.to_bytes()]], schema=_TRANSDUCERS_SCHEMA
            )

        # Include the partition ID in the salt to spread transducers from identical shards across groups.
        salted = transducers.withColumn(
            "lane", pmod(xxhash64("transducer", spark_partition_id()), lit(span))
        )
        groups = salted.repartition(num_partitions, "range", "lane").groupBy(
            "range", "lane"
        )
        return groups.applyInArrow(
            lambda group: merge_group(group), from_arrow_schema(_TRANSDUCERS_SCHEMA)
        )

    transducers = texts.mapInArrow(
        count_shard_ngrams, from_arrow_schema(_TRANSDUCERS_SCHEMA)
    )
    for span in spans:
        transducers = shuffle_and_merge(transducers, span)
    return transducers


def _count_ngrams(
    shard: pa.Table, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a shard's symbol table, its sorted distinct n-grams of up to ``max_words`` words, and their counts.

    The entry containing only a language symbol holds that language's total word count.
    """
    data, offsets = encode_texts(shard["text"])
    starts, lengths = word_bounds(data, _IS_WORD_BYTE)
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (
                np.append(0, np.cumsum(lengths)),
                data.lower().translate(None, SEPARATORS),
            ),
        ),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    symbols, labels = dictionary_encode_words(
        pa.concat_arrays([words, shard["lang"].combine_chunks().cast(pa.binary())])
    )
    clause_ids = np.searchsorted(
        np.flatnonzero(np.frombuffer(data.translate(_IS_BREAK), np.bool_)), starts
    )

    windows = np.full((len(words), max_words + 1), NO_WORD, np.int32)
    windows[:, 0] = np.repeat(
        labels[len(words) :], np.diff(np.searchsorted(starts, offsets))
    )
    for shift in range(min(max_words, len(words))):
        num_rows = len(words) - shift
        windows[:num_rows, shift + 1] = np.where(
            clause_ids[shift:] == clause_ids[:num_rows],
            labels[shift : len(words)],
            NO_WORD,
        )
    windows = windows.take(argsort_paths(windows), axis=0)

    # Each n-gram is the common prefix of a run of sorted windows, so its count is the run length.
    is_run_start = prefix_change_mask(windows)
    counts = np.zeros(windows.shape, np.int32)
    for depth, start_mask in enumerate(is_run_start.T):
        run_offsets = np.flatnonzero(start_mask)
        counts[run_offsets, depth] = np.diff(run_offsets, append=len(windows))
    flat_indices = np.flatnonzero(is_run_start & (windows != NO_WORD))
    paths = windows.take(flat_indices // (max_words + 1), axis=0)
    depths = (flat_indices % (max_words + 1)).astype(np.int16)
    for depth in range(1, max_words + 1):
        np.copyto(paths[:, depth], NO_WORD, where=depths < depth)
    return symbols, paths, counts.take(flat_indices)


def _decode_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for transducer in map(Transducer.from_bytes, batch["transducer"].to_pylist()):
            paths, counts = transducer.entries()
            valid_mask = paths != NO_WORD
            offsets = np.append(0, np.cumsum(valid_mask.sum(axis=1)))
            phrases = pa.ListArray.from_arrays(
                offsets, transducer.symbols.take(paths[valid_mask])
            )
            yield pa.record_batch([phrases, counts], schema=_COUNTS_SCHEMA)


def _count_subphrases(
    candidates: DataFrame, transducers: DataFrame, ranges: _PrefixRanges
) -> DataFrame:
    """Return one row per candidate, split (``cut``) and ``side``, with the subphrase (``part``) and its ``count``."""

    @arrow_udf("bigint")
    def find_range_ids(phrases: pa.Array) -> pa.Array:
        boundaries = ranges.borders.value
        return pa.array(
            [bisect_right(boundaries, tuple(phrase)) for phrase in phrases.to_pylist()],
            pa.int64(),
        )

    split_point = col("cut")
    length = size("phrase")
    suffix = array_prepend(F.slice("phrase", split_point + 2, length), col("phrase")[0])
    subphrases = array(F.slice("phrase", 1, split_point + 1), suffix)
    lookups = materialize(
        candidates.withColumn("cut", explode(sequence(lit(1), length - 2)))
        .select("*", posexplode(subphrases).alias("side", "part"))
        .withColumn("range", find_range_ids("part"))
    )
    columns = lookups.columns

    def add_counts(lookup_rows: pa.Table, transducer_rows: pa.Table) -> pa.Table:
        counts = _lookup_counts(
            lookup_rows["part"].combine_chunks(),
            Transducer.from_bytes(transducer_rows["transducer"][0].as_py()),
        )
        return lookup_rows.select(columns).append_column("count", pa.array(counts))

    schema = lookups.withColumn("count", col("a")).schema
    return cogroup_in_tiles(
        lookups, transducers, "range", _PARTS_PER_TASK
    ).applyInArrow(add_counts, schema)


def _lookup_counts(phrases: pa.ListArray, count_transducer: Transducer) -> np.ndarray:
    """Look up phrase counts by composing a transducer of distinct phrase IDs with ``count_transducer``."""
    symbols, labels = dictionary_encode_words(phrases.flatten())
    paths = np.full((len(phrases), len(count_transducer.layers)), NO_WORD, np.int32)
    paths[
        np.arange(paths.shape[1]) < pc.list_value_length(phrases).to_numpy()[:, None]
    ] = labels
    order = argsort_paths(paths)
    is_new = prefix_change_mask(paths[order])[:, -1]
    phrase_ids = np.cumsum(is_new)
    matched_ids, weights = Transducer.of_sorted(
        symbols, paths[order][is_new], phrase_ids[is_new]
    ).compose(count_transducer)
    counts_by_id = np.zeros(len(paths) + 1, np.int64)
    result = np.empty(len(paths), np.int64)
    counts_by_id[matched_ids] = weights
    result[order] = counts_by_id[phrase_ids]
    return result


def _select_min_score_splits(subphrases: DataFrame) -> DataFrame:
    """Select each candidate's lowest-scoring split as ``lowest``. Decimals keep scores exact for counts up to 10^16."""

    def get_side_count(side: int) -> Column:
        return F.max(when(col("side") == side, col("count")))

    phrase_count, left_count, right_count = (
        col(name).cast("decimal(19, 0)") for name in "alr"
    )
    score = call_function(
        "div", phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    ).alias("score")
    splits = (
        subphrases.repartition("phrase")
        .groupBy("phrase", "a", "cut")
        .agg(get_side_count(0).alias("l"), get_side_count(1).alias("r"))
    )
    return splits.groupBy("phrase", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("lowest")
    )


def _rank_top_phrases(scored: DataFrame, limit: int) -> DataFrame:
    """Rank the top ``limit`` phrases per language, using a score histogram to prune rows before sorting."""
    bucketed = scored.withColumn(
        "band", log_bucket(col("score"), _BUCKETS_PER_LOG_UNIT)
    )
    count_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("count")
    top_buckets = (
        bucketed.groupBy("lang", "band")
        .count()
        .withColumn("better", count_above)
        .where(col("better") < limit)
    )
    candidates = lookup_join(bucketed, top_buckets, ["lang", "band"], "inner")
    with setting(
        scored.sparkSession, "spark.sql.optimizer.windowGroupLimitThreshold", limit
    ):
        return materialize(
            top_per_key(
                candidates, ["lang"], [desc("score"), desc("a"), "phrase"], limit
            )
        )
