"""Detect benchmark contamination in documents with size-partitioned MinHash (based on Zhu et al., VLDB 2016).

A short item and a long document have very low Jaccard similarity even if the document contains the item. Items are
therefore partitioned by size, and for each partition documents are split into windows sized to fit its largest item.
Within a partition, containment gives a lower bound on the probability that an item's MinHash matches a window's,
and that bound determines how many MinHashes must match. Candidates are verified against the full document.
An item shorter than a shingle hashes to a single value, which serves as its MinHash and is looked up directly.

Small benchmarks are indexed and broadcast. Larger ones use a join between item and window MinHashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.linking import to_exact_fraction
from forecourt.llm.words import (
    RaggedArray,
    hash_normalized_tokens,
    select_id_and_text,
    minhashes,
    concat_ranges,
    iter_segments,
    shingles,
    sorted_unique,
)
from forecourt.operators.joins import join_in_tiles, lookup_join
from forecourt.sources.storage import materialize, releases_scratch

BROADCAST_BYTES = 4 << 20

_MIN_WINDOW_SIZE = 16
# Approximate fixed index overhead per item, in equivalent bytes of text.
_ITEM_OVERHEAD_BYTES = 128
_FILTER_SLOTS = 1 << 22
# Caps the Bloom filter at 32 MB. A more saturated filter only lets more false positives into the join.
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_HASHES_PER_TILE = 2048
_KEY_TYPE = pa.struct({"id": pa.int64(), "version": pa.int64()})
_VALUES_SCHEMA = pa.schema({"key": _KEY_TYPE, "value": pa.int64()})
_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "width": pa.int64(),
        "window": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)
_LEAKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64()}
)


@releases_scratch
def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``doc_id, item_id`` pairs whose ``containment`` is at least ``threshold``.

    ``items`` has ``item_id`` and ``text`` columns. Containment is the fraction of an item's shingles found anywhere
    in a document of any length, ignoring case and punctuation. Every returned pair is verified exactly, and the
    false negative rate is about ``miss_rate``. A benchmark of up to ``broadcast_bytes`` in total needs one scan of
    the documents; a larger one needs two.

    Null text is treated as empty. An item with fewer than ``width`` words forms a single shorter shingle, and an
    item with no words matches nothing. Null IDs are preserved. Duplicate pairs are reduced to the one with the
    highest containment. The result is empty if either input is empty. Other columns are ignored.
    """
    share = to_exact_fraction(threshold)
    if not 0 < miss_rate < 1:
        raise ValueError("The miss rate must lie between 0 and 1.")
    items = (
        items.select(col("item_id").cast("bigint"), col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items.agg(
            F.sum(octet_length("text").cast("bigint") + _ITEM_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    search = _search_by_broadcast if total_bytes <= broadcast_bytes else _search_by_join
    matches = search(select_id_and_text(docs), items, width, share, miss_rate)
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``leaks`` from ``find_leaks``, sorted by item ID.

    Rows with the same ID get the same result, and null IDs are treated as equal.
    """
    leaks = find_leaks(docs, items, width, threshold)
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaky_id")).agg(
        sort_array(collect_list(struct("item_id", "containment"))).alias("leaks")
    )
    joined = docs.select("doc_id").join(
        leaks_by_doc, col("doc_id").eqNullSafe(col("leaky_id")), "left"
    )
    return joined.select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, leaving the rest unchanged."""
    contaminated_ids = find_leaks(docs, items, width, threshold).select("doc_id")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def min_matching_hashes(num_hashes: int, match_prob: float, miss_rate: float) -> int:
    """Return the largest k with ``P(Binomial(num_hashes, match_prob) < k) <= miss_rate``, but at least 1."""
    min_matches = 0
    pmf = (1 - match_prob) ** num_hashes
    cdf = pmf
    while cdf <= miss_rate:
        pmf *= (
            (num_hashes - min_matches)
            / (min_matches + 1)
            * match_prob
            / (1 - match_prob)
        )
        cdf += pmf
        min_matches += 1
    return max(min_matches, 1)


@dataclass(frozen=True)
class _MinHashConfig:
    """MinHash parameters for one size partition: window size, number of hashes and minimum number of matches."""

    window: int
    hashes: int
    needed: int

    @classmethod
    def tuned(
        cls, window: int, min_item_size: int, threshold: Fraction, miss_rate: float
    ) -> _MinHashConfig:
        if window == 1:
            return cls(window, hashes=1, needed=1)
        # A match requires the item's minimum-hash shingle to occur in the document and be the minimum of its window.
        match_prob = float(threshold) * min_item_size / (min_item_size + window)
        num_hashes = math.ceil(1.5 * math.log(miss_rate) / math.log1p(-match_prob))
        return cls(
            window, num_hashes, min_matching_hashes(num_hashes, match_prob, miss_rate)
        )

    def of_windows(
        self, doc_shingles: RaggedArray, may_match: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document row indices and values of the window MinHashes that pass the ``may_match`` filter."""
        window_counts = -(-doc_shingles.sizes() // self.window)
        rows = np.repeat(np.arange(len(doc_shingles)), window_counts)
        starts = (
            doc_shingles.offsets[rows]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self.window
        )
        values = minhashes(doc_shingles.values, starts, self.hashes).ravel()
        probe_indices = np.flatnonzero(may_match(values))
        return rows[probe_indices % max(len(rows), 1)], values[probe_indices]


def _choose_window_size(num_shingles: int) -> int:
    return max(_MIN_WINDOW_SIZE, 1 << (num_shingles - 1).bit_length())


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, width: int, share: Fraction, miss_rate: float
) -> DataFrame:
    # Use cloudpickle: broadcasts pickle classes by reference, which would require this package on the executors.
    pickled_index = cloudpickle.dumps(
        _ItemIndex(items.toArrow(), width, share, miss_rate)
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(pickled_index)

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            cloudpickle.loads(broadcast_index.value).leaks, iter_segments(batches)
        )

    leaks = materialize(docs.mapInArrow(probe_index, from_arrow_schema(_LEAKS_SCHEMA)))
    broadcast_index.unpersist()
    return leaks


def _search_by_join(
    docs: DataFrame, items: DataFrame, width: int, share: Fraction, miss_rate: float
) -> DataFrame:
    """Find candidate pairs in one scan, then verify them in a second that shingles only the candidate documents."""
    docs = _with_join_key(docs, "doc_id")
    shingle_sets = materialize(_shingle_items(_with_join_key(items, "item_id"), width))
    partitions = (
        shingle_sets.groupBy("width", "window").agg(F.min(size("shingles"))).collect()
    )
    configs = {
        (shingle_width, window): _MinHashConfig.tuned(
            window, min_size, share, miss_rate
        )
        for shingle_width, window, min_size in partitions
    }
    item_hashes = materialize(_compute_item_minhashes(shingle_sets, configs))
    window_hashes = materialize(
        _compute_window_minhashes(
            docs, configs, _build_bloom_filter(item_hashes)
        ).distinct()
    )
    matches_by_pair = join_in_tiles(
        window_hashes, item_hashes, ["value"], _HASHES_PER_TILE
    ).groupBy("key", "item", "needed")
    candidates = materialize(
        matches_by_pair.count()
        .where(col("count") >= col("needed"))
        .select("key", "item")
    )

    item_sets = shingle_sets.select(
        col("key").alias("item"),
        size("shingles").cast("bigint").alias("size"),
        "shingles",
    )
    item_shingles = lookup_join(candidates, item_sets, ["item"], "inner").withColumn(
        "value", explode("shingles")
    )
    doc_shingles = _explode_shingles(
        docs.join(candidates, "key", "left_semi"),
        sorted({shingle_width for shingle_width, _ in configs}),
    )
    overlap_counts = (
        item_shingles.join(doc_shingles, ["key", "value"], "left_semi")
        .groupBy("key", "item", "size")
        .count()
    )
    verified = overlap_counts.where(
        col("count") * share.denominator >= col("size") * share.numerator
    )
    return materialize(
        verified.select("key.id", "item.id", col("count") / col("size")).toDF(
            *_LEAKS_SCHEMA.names
        )
    )


def _with_join_key(rows: DataFrame, id_column: str) -> DataFrame:
    """Return ``text`` with a null-safe join ``key`` that distinguishes different texts with the same ID."""
    return rows.select(
        struct(col(id_column).alias("id"), xxhash64("text").alias("version")).alias(
            "key"
        ),
        "text",
    )


def _shingle_items(items: DataFrame, width: int) -> DataFrame:
    def build_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches):
            tokens = hash_normalized_tokens(segment["text"])
            item_shingles, widths = shingles(tokens, width), np.minimum(
                tokens.sizes(), width
            )
            shingle_sets = [
                sorted_unique(item_shingles[row]).view(np.int64)
                for row in range(len(item_shingles))
            ]
            window_sizes = np.where(
                widths < width,
                1,
                [_choose_window_size(len(shingle_set)) for shingle_set in shingle_sets],
            )
            yield pa.record_batch(
                [segment["key"], widths, window_sizes, shingle_sets],
                schema=_SHINGLE_SETS_SCHEMA,
            )

    return items.mapInArrow(
        build_shingle_sets, from_arrow_schema(_SHINGLE_SETS_SCHEMA)
    ).where(col("width") > 0)


def _compute_item_minhashes(
    shingle_sets: DataFrame, configs: dict[tuple[int, int], _MinHashConfig]
) -> DataFrame:
    schema = pa.schema({"item": _KEY_TYPE, "value": pa.int64(), "needed": pa.int64()})

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (width, window), config in configs.items():
                partition = batch.filter(
                    (batch["width"].to_numpy() == width)
                    & (batch["window"].to_numpy() == window)
                )
                flat_shingles = partition["shingles"].flatten().to_numpy()
                sizes = partition["shingles"].value_lengths().to_numpy()
                values = minhashes(
                    flat_shingles.view(np.uint64),
                    np.cumsum(sizes) - sizes,
                    config.hashes,
                ).ravel()
                keys = partition["key"].take(
                    np.tile(np.arange(len(partition)), config.hashes)
                )
                yield pa.record_batch(
                    [keys, values.view(np.int64), np.full(len(keys), config.needed)],
                    schema=schema,
                )

    return shingle_sets.mapInArrow(hash_items, from_arrow_schema(schema))


def _build_bloom_filter(item_hashes: DataFrame) -> Broadcast[np.ndarray]:
    """Broadcast a size-capped, single-hash Bloom filter of item MinHashes to drop most non-matches before shuffling."""
    bitset = np.zeros(
        min(1 << item_hashes.count().bit_length(), _MAX_BLOOM_FILTER_WORDS), np.int64
    )
    word_index = shiftright("value", 6).bitwiseAND(len(bitset) - 1)
    word_masks = (
        item_hashes.groupBy(word_index)
        .agg(bit_or(expr("shiftleft(1L, int(value & 63))")))
        .toArrow()
    )
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return item_hashes.sparkSession.sparkContext.broadcast(bitset)


def _compute_window_minhashes(
    docs: DataFrame,
    configs: dict[tuple[int, int], _MinHashConfig],
    bloom_filter: Broadcast,
) -> DataFrame:
    def may_match(values: np.ndarray) -> np.ndarray:
        bitset = bloom_filter.value
        signed = values.view(np.int64)
        return (bitset[(signed >> 6) & (len(bitset) - 1)] >> (signed & 63)) & 1

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches):
            tokens = hash_normalized_tokens(segment["text"])
            shingles_by_width = {
                width: shingles(tokens, width)
                for width in {width for width, _ in configs}
            }
            for (width, _), config in configs.items():
                rows, values = config.of_windows(shingles_by_width[width], may_match)
                yield pa.record_batch(
                    [segment["key"].take(rows), values.view(np.int64)],
                    schema=_VALUES_SCHEMA,
                )

    return docs.mapInArrow(hash_windows, from_arrow_schema(_VALUES_SCHEMA))


def _explode_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches):
            tokens = hash_normalized_tokens(segment["text"])
            for doc_shingles in (shingles(tokens, width) for width in widths):
                yield pa.record_batch(
                    [
                        segment["key"].take(doc_shingles.owners()),
                        doc_shingles.values.view(np.int64),
                    ],
                    schema=_VALUES_SCHEMA,
                )

    return docs.mapInArrow(emit_shingles, from_arrow_schema(_VALUES_SCHEMA))


@dataclass(frozen=True)
class _IndexPartition:
    """Sorted MinHashes for one size partition, with a parallel array of item indices."""

    sketch: _MinHashConfig
    values: np.ndarray
    items: np.ndarray


class _ItemIndex:
    def __init__(
        self, items: pa.Table, width: int, threshold: Fraction, miss_rate: float
    ) -> None:
        tokens = hash_normalized_tokens(items["text"])
        full_width_rows = np.flatnonzero(tokens.sizes() >= width)
        item_shingles = shingles(tokens, width)
        self._width, self._threshold = width, threshold
        self._short: dict[int, dict[int, list[int | None]]] = {}
        for row, length in enumerate(tokens.sizes().tolist()):
            if 0 < length < width:
                ids_by_hash = self._short.setdefault(length, {})
                ids_by_hash.setdefault(int(item_shingles[row][0]), []).append(
                    items["item_id"][row].as_py()
                )
        self._ids = items["item_id"].take(full_width_rows).to_pylist()
        self._sets = [sorted_unique(item_shingles[row]) for row in full_width_rows]
        window_sizes = np.array(
            [_choose_window_size(len(shingle_set)) for shingle_set in self._sets]
        )
        self._partitions = [
            self._partition(
                int(window), np.flatnonzero(window_sizes == window), miss_rate
            )
            for window in np.unique(window_sizes)
        ]
        self._may_be_indexed = np.zeros(_FILTER_SLOTS, np.bool_)
        for partition in self._partitions:
            self._may_be_indexed[_filter_slots(partition.values)] = True
        for ids_by_hash in self._short.values():
            self._may_be_indexed[
                _filter_slots(np.array(list(ids_by_hash), np.uint64))
            ] = True

    def leaks(self, segment: pa.RecordBatch) -> pa.RecordBatch:
        tokens = hash_normalized_tokens(segment["text"])
        doc_ids = segment["doc_id"].to_pylist()
        doc_shingles = shingles(tokens, self._width)
        doc_sets = {}
        matches = [
            {"doc_id": doc_ids[row], "item_id": item_id, "containment": 1.0}
            for row, item_id in self._short_items(tokens)
        ]
        for partition in self._partitions:
            for row, item_index in self._candidates(doc_shingles, partition):
                if row not in doc_sets:
                    doc_sets[row] = sorted_unique(doc_shingles[row])
                item_set = self._sets[item_index]
                overlap = np.count_nonzero(
                    doc_sets[row].take(
                        np.searchsorted(doc_sets[row], item_set), mode="clip"
                    )
                    == item_set
                )
                if Fraction(int(overlap), len(item_set)) >= self._threshold:
                    matches.append(
                        {
                            "doc_id": doc_ids[row],
                            "item_id": self._ids[item_index],
                            "containment": overlap / len(item_set),
                        }
                    )
        return pa.RecordBatch.from_pylist(matches, _LEAKS_SCHEMA)

    def _short_items(self, tokens: RaggedArray) -> Iterator[tuple[int, int | None]]:
        for length, ids_by_hash in self._short.items():
            doc_shingles = shingles(tokens, length)
            probe_indices = np.flatnonzero(
                self._may_be_indexed[_filter_slots(doc_shingles.values)]
            )
            for row, value in set(
                zip(
                    doc_shingles.owners()[probe_indices].tolist(),
                    doc_shingles.values[probe_indices].tolist(),
                )
            ):
                yield from ((row, item_id) for item_id in ids_by_hash.get(value, ()))

    def _partition(
        self, window: int, items: np.ndarray, miss_rate: float
    ) -> _IndexPartition:
        item_sets = [self._sets[item_index] for item_index in items]
        packed_sets = RaggedArray.of_sizes(
            np.concatenate(item_sets), [len(item_set) for item_set in item_sets]
        )
        config = _MinHashConfig.tuned(
            window, int(packed_sets.sizes().min()), self._threshold, miss_rate
        )
        values = minhashes(
            packed_sets.values, packed_sets.offsets[:-1], config.hashes
        ).ravel()
        order = np.argsort(values)
        return _IndexPartition(
            config, values[order], np.tile(items, config.hashes)[order].astype(np.int32)
        )

    def _candidates(
        self, doc_shingles: RaggedArray, partition: _IndexPartition
    ) -> Iterator[tuple[int, int]]:
        """Return the (document row, item index) pairs with enough matching MinHashes across all windows."""
        rows, values = partition.sketch.of_windows(
            doc_shingles, lambda values: self._may_be_indexed[_filter_slots(values)]
        )
        starts, ends = (
            np.searchsorted(partition.values, values, side)
            for side in ("left", "right")
        )
        hit_rows = np.repeat(rows, ends - starts)
        unique_hits = sorted_unique(
            hit_rows << 32 | concat_ranges(starts, ends - starts)
        )
        pairs, match_counts = np.unique(
            unique_hits >> 32 << 32 | partition.items[unique_hits & 0xFFFFFFFF],
            return_counts=True,
        )
        return (
            divmod(pair, 1 << 32)
            for pair in pairs[match_counts >= partition.sketch.needed].tolist()
        )


def _filter_slots(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) & (_FILTER_SLOTS - 1)
