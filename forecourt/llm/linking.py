"""Verify and cluster similar shingle sets without producing a row per pair.

Sets that are likely to be similar are grouped into packs of bounded size. A tile is a pair of packs whose signatures
share enough tokens, and one task verifies those of its sets that contain a shared token. The task emits only each
set's link count and one set that it is connected to. A dense cluster of near-duplicates (a ``crowd``) is thus split
into many evenly sized tasks with small outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.words import RaggedArray, concat_ranges
from forecourt.operators.components import connected_components
from forecourt.operators.joins import join_in_tiles, lookup_join
from forecourt.session import task_count
from forecourt.sources.storage import materialize, releases_scratch

SET_FIELDS = {
    "digest": pa.binary(),
    "shingles": pa.binary(),
    "signature": pa.list_(pa.int64()),
    "matches": pa.int32(),
    "home": pa.int64(),
}
SETS_PER_PACK = 512

# A set with more shingles than this occupies multiple slots in a pack.
_SHINGLES_PER_SLOT = 1024
# Up to this many packs per ``home`` key, comparing all pairs is cheaper than an initial clustering pass.
_SMALL_PACK_COUNT = 8
# A token in more packs than this is a hot key. Its packs are joined in a grid, with this many on each side of a cell.
_PACKS_PER_CELL = 256
_LINKS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "root": pa.binary(), "n_links": pa.int64()}
)
_LINKS_PER_BATCH = 10_000


def build_set_record(
    shingles: np.ndarray,
    signature: np.ndarray | None = None,
    matches: int = 1,
    home: np.uint64 | None = None,
) -> dict[str, object]:
    """Build the ``SET_FIELDS`` record for a sorted set of hashes.

    Two sets are compared if their signature overlap is at least the smaller of their ``matches``. ``home`` is a
    locality key: sets that share it are packed together, which affects only performance. A set without a signature
    matches only its exact duplicates.
    """
    data = shingles.tobytes()
    fields = {"digest": hashlib.blake2b(data, digest_size=16).digest()}
    if signature is not None:
        fields.update(
            shingles=data,
            signature=signature.view(np.int64),
            matches=matches,
            home=home.view(np.int64),
        )
    return fields


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to its intended fraction, so that boundary values compare exactly."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


@releases_scratch
def link_sets(
    sets: DataFrame, threshold: float, pack_sets: int = SETS_PER_PACK
) -> DataFrame:
    """Cluster rows of ``SET_FIELDS`` and an orderable ``member`` by Jaccard similarity of at least ``threshold``.

    Returns a row for each ``digest`` whose members have any links, with ``first_member`` (the minimum member of its
    connected component) and ``n_links`` (the number of links that each of its members has).
    """
    distinct_sets = _deduplicate_sets(sets)
    exact_threshold = to_exact_fraction(threshold)
    packed = _assign_packs(distinct_sets, pack_sets)
    links = _verify_tiles(
        packed, _build_candidate_tiles(packed, exact_threshold), exact_threshold
    )
    link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    groups = _assign_representatives(
        distinct_sets, links.select("digest", "root")
    ).join(link_counts, "digest", "left")
    return groups.select(
        "digest",
        "first_member",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )


@releases_scratch
def group_sets(
    sets: DataFrame, threshold: float, pack_sets: int = SETS_PER_PACK
) -> DataFrame:
    """Return the same ``digest`` and ``first_member`` as ``link_sets``, without the link counts.

    Extra links within a component are redundant. A first pass therefore connects each dense cluster of near-duplicates
    with one tile per pack, and a second verifies all candidate pairs except those within one cluster. This keeps the
    work per cluster linear in its size.
    """
    distinct_sets = _deduplicate_sets(sets)
    exact_threshold = to_exact_fraction(threshold)
    packed = _assign_packs(distinct_sets, pack_sets)
    edges = []
    if not packed.where(col("packs") > _SMALL_PACK_COUNT).isEmpty():
        clusters = _find_dense_clusters(
            packed.where(col("packs") > 1), exact_threshold, pack_sets
        )
        locality_key = when(col("crowd").isNull(), col("home")).otherwise(
            xxhash64("crowd")
        )
        packed = _assign_packs(
            distinct_sets.drop("crowd")
            .join(clusters, "digest", "left")
            .withColumn("home", locality_key),
            pack_sets,
        )
        edges.append(clusters)
    edges.append(
        _verify_tiles(
            packed, _build_candidate_tiles(packed, exact_threshold), exact_threshold
        ).select("digest", "root")
    )
    return _assign_representatives(
        distinct_sets, reduce(DataFrame.union, edges)
    ).select("digest", "first_member")


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate by ``digest``, adding each set's pack slot count (``places``) and a null cluster id (``crowd``)."""
    field_aggs = [first(name).alias(name) for name in SET_FIELDS if name != "digest"]
    distinct_sets = sets.groupBy("digest").agg(
        count("*").alias("copies"), F.min("member").alias("member"), *field_aggs
    )
    n_slots = ceil(octet_length("shingles") / (8 * _SHINGLES_PER_SLOT))
    return materialize(distinct_sets.withColumn("places", n_slots)).withColumn(
        "crowd", lit(None).cast("binary")
    )


def _assign_representatives(distinct_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the sets that have an edge or multiple ``copies``, each with the ``first_member`` of its component."""
    components = connected_components(edges.toDF("left", "right")).withColumnRenamed(
        "node", "digest"
    )
    linked = materialize(
        distinct_sets.join(components, "digest", "left")
        .where(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "digest",
            "member",
            "copies",
            coalesce("component", "digest").alias("component"),
        )
    )
    return lookup_join(
        linked,
        linked.groupBy("component").agg(F.min("member").alias("first_member")),
        ["component"],
    )


def _assign_packs(sets: DataFrame, pack_sets: int) -> DataFrame:
    """Assign a ``pack`` to each set with a ``home`` key. Keys that need multiple ``packs`` are salted with ``part``."""
    keyed_sets = sets.where(col("home").isNotNull())
    pack_counts = keyed_sets.groupBy("home").agg(
        ceil(F.sum("places") / pack_sets).alias("packs")
    )
    salt = pmod(xxhash64("digest"), coalesce("packs", lit(1)))
    salted_sets = lookup_join(
        keyed_sets, pack_counts.where(col("packs") > 1), ["home"]
    ).withColumn("part", salt)
    return salted_sets.withColumn("pack", xxhash64("home", "part"))


@releases_scratch
def _find_dense_clusters(
    crowded: DataFrame, threshold: Fraction, min_sets: int
) -> DataFrame:
    """Find clusters of at least ``min_sets`` sets using only a few tiles, and map each ``digest`` to its ``crowd`` id.

    The packs of a ``home`` key are compared along a binary tree, and the first packs of all keys with each other.
    """
    endpoints = col("pack"), xxhash64("home", shiftright("part", 1))
    tree_tiles = crowded.where(col("part") > 0).select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    root_tiles = _build_candidate_tiles(crowded.where(col("part") == 0), threshold)
    links = _verify_tiles(
        crowded,
        root_tiles.unionByName(tree_tiles.distinct(), allowMissingColumns=True),
        threshold,
    )
    components = connected_components(
        links.select("digest", "root").toDF("left", "right")
    )
    large_components = (
        components.groupBy("component").count().where(col("count") >= min_sets)
    )
    members = lookup_join(components, large_components, ["component"], "inner")
    return materialize(
        members.select(col("node").alias("digest"), col("component").alias("crowd"))
    )


def _build_candidate_tiles(packed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pack pairs ``low <= high`` whose shared signature ``tokens`` meet their sets' lowest required overlap.

    A tile's ``cost`` is the maximum number of set pairs that share any one of its tokens.
    """
    return (
        _join_packs_on_tokens(packed, threshold)
        .groupBy(
            least("pack", "other_pack").alias("low"),
            greatest("pack", "other_pack").alias("high"),
        )
        .agg(
            collect_list("token").alias("tokens"),
            F.min(least("matches", "other_matches")).alias("needed"),
            F.max(col("sets") * col("other_sets")).alias("cost"),
        )
        .where(F.size("tokens") >= col("needed"))
        .drop("needed")
    )


def _join_packs_on_tokens(packed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row per ``token`` shared by a ``pack`` and an ``other_pack`` whose sets pass the Jaccard size filter.

    The join never generates pairs within one cluster: each pack first looks up the other clusters that have its token.
    """
    size = octet_length("shingles").cast("bigint").alias("size")
    postings = materialize(
        packed.select("pack", "crowd", "matches", size, "signature")
        .withColumn("token", explode("signature"))
        .groupBy("token", "pack", "crowd")
        .agg(
            F.min("matches").alias("matches"),
            count("*").alias("sets"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    hot_tokens = postings.groupBy("token").count().where(col("count") > _PACKS_PER_CELL)
    join = (
        _inner_join
        if hot_tokens.isEmpty()
        else partial(join_in_tiles, tile_rows=_PACKS_PER_CELL)
    )

    other_postings = postings.toDF(
        "token", *(f"other_{name}" for name in postings.columns[1:])
    )
    pack, other_pack, cluster, other_cluster = map(
        col, ("pack", "other_pack", "crowd", "other_crowd")
    )
    is_distinct_pair = (
        other_cluster.isNotNull()
        | (pack < other_pack)
        | (pack == other_pack) & (col("sets") > 1)
    )
    unclustered_pairs = join(
        postings.where(cluster.isNull()), other_postings, ["token"]
    ).where(is_distinct_pair)
    token_clusters = other_postings.select("token", "other_crowd").dropna().distinct()
    cross_cluster_postings = join(
        postings.where(cluster.isNotNull()), token_clusters, ["token"]
    ).where(cluster < other_cluster)
    max_intersection = least("largest", "other_largest")
    min_union = greatest("smallest", "other_smallest")
    candidate_pairs = unclustered_pairs.unionByName(
        join(cross_cluster_postings, other_postings, ["token", "other_crowd"])
    )
    return candidate_pairs.where(
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )


def _inner_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right, keys)


def _assign_tasks_by_cost(tiles: DataFrame, n_tasks: int) -> DataFrame:
    """Assign each tile a ``task``, round-robin in cost order within each partition, from a per-partition offset."""
    position = monotonically_increasing_id() + F.hash(spark_partition_id())
    return materialize(
        tiles.sortWithinPartitions("cost").withColumn(
            "task", pmod(position, lit(n_tasks)).cast("int")
        )
    )


def _verify_tiles(
    packed: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each tile and materialize its links as ``_LINKS_SCHEMA`` rows.

    Only sets that contain one of the tile's ``tokens`` are compared, or all of its sets if ``tokens`` is null.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        tiles = (
            list(members) for _, members in groupby(rows, itemgetter("low", "high"))
        )
        links = (
            link for members in tiles for link in _find_tile_links(members, threshold)
        )
        while chunk := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LINKS_SCHEMA)

    sets = packed.select("pack", "digest", "copies", "shingles", "signature", "matches")
    n_tasks = task_count(packed.sparkSession)
    sides = _assign_tasks_by_cost(tiles, n_tasks).withColumn(
        "side", explode(array_distinct(array("low", "high")))
    )
    has_token = col("tokens").isNull() | arrays_overlap("signature", "tokens")
    tile_sets = sides.join(sets, (col("side") == col("pack")) & has_token)
    partitioned = tile_sets.drop("side", "tokens", "cost").repartitionById(
        n_tasks, "task"
    )
    return materialize(
        partitioned.sortWithinPartitions("low", "high", "pack").mapInArrow(
            verify_partition, from_arrow_schema(_LINKS_SCHEMA)
        )
    )


def _find_tile_links(members: list[dict], threshold: Fraction) -> Iterator[dict]:
    """Compare each set in the low pack with each in the high pack, or each pair once if both are the same pack."""
    signatures = _IntersectionCounter(
        [np.array(member["signature"]) for member in members]
    )
    shingles = _IntersectionCounter(
        [np.frombuffer(member["shingles"], np.uint64) for member in members]
    )
    matches, copies = (
        np.array([member[name] for member in members]) for name in ("matches", "copies")
    )
    n_low_sets = sum(member["pack"] == member["low"] for member in members)
    n_links = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for i in range(min(n_low_sets, len(members) - 1)):
        others = np.arange(
            n_low_sets if n_low_sets < len(members) else i + 1, len(members)
        )
        candidates = others[
            signatures.shared(i, others) >= np.minimum(matches[i], matches[others])
        ]
        intersection = shingles.shared(i, candidates)
        union = shingles.sizes[i] + shingles.sizes[candidates] - intersection
        linked = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        n_links[i] += copies[linked].sum()
        n_links[linked] += copies[i]
        merge_mask = np.zeros(len(members), np.bool_)
        merge_mask[roots[linked]] = True
        roots[merge_mask[roots]] = roots[i]
    for i in np.flatnonzero(n_links):
        yield {
            "digest": members[i]["digest"],
            "root": members[roots[i]]["digest"],
            "n_links": n_links[i],
        }


class _IntersectionCounter:
    """Compute intersection sizes between non-empty sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._sets = RaggedArray.of_sizes(codes, self.sizes)
        self._marked = np.zeros(len(tokens), np.int32)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        sizes = self.sizes[others]
        self._marked[self._sets[one]] = 1
        hits = self._marked[
            self._sets.values[concat_ranges(self._sets.offsets[others], sizes)]
        ]
        self._marked[self._sets[one]] = 0
        return np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
