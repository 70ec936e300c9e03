"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize, release, releases_scratch

_ENDPOINT_COLUMNS = ("left", "right")
# With a fixed hash order, any star graph contracts in two steps; reseeding at every step would only halve it each time.
_STEPS_PER_ORDER = 3


@releases_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(left, right)`` edges with its ``component``, identified by a representative node.

    Each step relabels every node with the lowest-hash node among itself and its neighbours.
    The graph shrinks by a constant factor regardless of topology, so even a long chain takes a
    logarithmic number of steps, and a component adds no cost once it has contracted to a single node.
    """
    mappings = []
    edges = materialize(_simplify_edges(edges))
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _find_min_neighbours(edges, seed=len(mappings) // _STEPS_PER_ORDER)
        )
        mappings.append(mapping)
        contracted = materialize(
            _simplify_edges(
                _relabel_nodes(_relabel_nodes(edges, "left", mapping), "right", mapping)
            )
        )
        release(edges)
        edges = contracted

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(previous_mapping, "component", labels))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges."""
    ordered = edges.select(
        least(*_ENDPOINT_COLUMNS).alias("left"),
        greatest(*_ENDPOINT_COLUMNS).alias("right"),
    )
    return ordered.filter(col("left") != col("right")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash = (
        xxhash64(endpoint, lit(seed)) for endpoint in _ENDPOINT_COLUMNS
    )
    min_endpoint = when(left_hash < right_hash, col("left")).otherwise(col("right"))
    endpoints = edges.withColumn("node", explode(array(*_ENDPOINT_COLUMNS)))
    return endpoints.groupBy("node").agg(
        min_by(min_endpoint, least(left_hash, right_hash)).alias("component")
    )


def _relabel_nodes(rows: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows,
        mapping.select("node", "component").toDF(node_col, "_new"),
        [node_col],
        stored=True,
    )
    return joined.withColumn(node_col, coalesce("_new", node_col)).drop("_new")
