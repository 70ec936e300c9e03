"""Compute corpus-wide frequencies for the words or shingles in each document.

Joining on the keys would shuffle one row per token, and a hot key would overload one task. Instead, documents
are hash-partitioned into blocks of bounded size. Each block pre-aggregates its keys and sends them in packed runs
to the shards that own them; each shard sums the partial counts and returns the totals for each run. A key is
shuffled once per block regardless of its frequency, and no count table is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.words import run_starts
from forecourt.session import task_count

BLOCK_BYTES = 8 << 20

_ROW_BYTES = 64
# A key's high bits determine its shard, so only its low bytes need to be shuffled.
_SHUFFLE_KEY_BYTES = 6
# Nearly all counts fit in one byte. The rest are replaced by this sentinel and stored in full in a second column.
_OVERFLOW_MARKER = 255
_TOTALS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "small": pa.binary(),
        "large": pa.binary(),
    }
)
_RUNS_SCHEMA = _TOTALS_SCHEMA.append(pa.field("keys", pa.binary()))


class DocumentBlocks:
    """Rows with ``doc_id`` and ``text``, hash-partitioned by ID into blocks of about ``block_bytes``.

    Callbacks passed to ``totals`` and ``apply`` receive a block as an Arrow table with no guaranteed row order.
    For each previous ``totals`` result passed in, they also receive a flat array of corpus-wide totals, aligned
    with the counts that the block emitted in that pass.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        total_bytes = (
            rows.agg(F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
            or 0
        )
        self._count = max(
            task_count(rows.sparkSession, per_core=4),
            math.ceil(total_bytes / block_bytes),
        )
        self._blocks = rows.withColumn(
            "block", pmod(xxhash64("doc_id"), lit(self._count))
        ).groupBy("block")

    def totals(
        self,
        count_keys: Callable[..., tuple[np.ndarray, np.ndarray]],
        *previous_totals: DataFrame,
        merge: np.ufunc = np.add,
    ) -> DataFrame:
        """Aggregate counts by key across all blocks using ``merge``, which defaults to a sum.

        ``count_keys`` must return a block's sorted distinct hashes, and an integer or a row of integers per hash.
        """
        num_shards = self._count

        def emit_partial_counts(block: pa.Table, *block_totals: np.ndarray) -> pa.Table:
            return _runs(
                block["block"][0].as_py(), *count_keys(block, *block_totals), num_shards
            )

        by_shard = self.apply(
            emit_partial_counts, _RUNS_SCHEMA, *previous_totals
        ).groupBy("shard")
        return by_shard.applyInArrow(
            lambda runs: _merge_shard_counts(runs, merge),
            from_arrow_schema(_TOTALS_SCHEMA),
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: pa.Schema, *totals: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block, producing a table with the given schema."""
        if not totals:
            return self._blocks.applyInArrow(
                lambda block: func(block), from_arrow_schema(schema)
            )
        pass_ids = range(len(totals))

        def apply_with_totals(block: pa.Table, packed_totals: pa.Table) -> pa.Table:
            sorted_totals = packed_totals.sort_by("shard")
            totals_by_pass = (
                sorted_totals.filter(pc.equal(sorted_totals["tally"], pass_id))
                for pass_id in pass_ids
            )
            return func(
                block, *(_unpack_counts(pass_totals) for pass_totals in totals_by_pass)
            )

        all_totals = reduce(
            DataFrame.union,
            (totals[pass_id].withColumn("tally", lit(pass_id)) for pass_id in pass_ids),
        )
        return self._blocks.cogroup(all_totals.groupBy("block")).applyInArrow(
            apply_with_totals, from_arrow_schema(schema)
        )


def _runs(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    if not len(keys):
        return _RUNS_SCHEMA.empty_table()
    shard_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).astype(np.int64)
    starts = run_starts(shard_ids)
    offsets = np.append(starts, len(keys))
    low_bytes = keys.view(np.uint8).reshape(-1, 8)[:, :_SHUFFLE_KEY_BYTES]
    packed = [
        *_pack_counts(counts, offsets),
        _pack_binary(low_bytes, offsets * _SHUFFLE_KEY_BYTES),
    ]
    return pa.table(
        [np.full(len(starts), block_id), shard_ids[starts], *packed],
        schema=_RUNS_SCHEMA,
    )


def _merge_shard_counts(runs: pa.Table, merge: np.ufunc) -> pa.Table:
    low_bytes = _unpack_binary(runs["keys"]).reshape(-1, _SHUFFLE_KEY_BYTES)
    keys = (
        np.pad(low_bytes, ((0, 0), (0, 8 - _SHUFFLE_KEY_BYTES))).view(np.uint64).ravel()
    )
    counts = _unpack_counts(runs).reshape(len(keys), -1)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        merge.reduceat(counts[order], starts), np.diff(starts, append=len(keys)), axis=0
    )
    offsets = np.append(
        0, np.cumsum(pc.binary_length(runs["keys"]).to_numpy() // _SHUFFLE_KEY_BYTES)
    )
    return pa.table(
        [runs["block"], runs["shard"], *_pack_counts(totals, offsets)],
        schema=_TOTALS_SCHEMA,
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    flat_counts = counts.astype(np.int64, copy=False).ravel()
    offsets = offsets * (counts.size // len(counts))
    clipped_counts = np.minimum(flat_counts.view(np.uint64), _OVERFLOW_MARKER).astype(
        np.uint8
    )
    overflow_indices = np.flatnonzero(clipped_counts == _OVERFLOW_MARKER)
    return [
        _pack_binary(clipped_counts, offsets),
        _pack_binary(
            flat_counts[overflow_indices],
            flat_counts.itemsize * np.searchsorted(overflow_indices, offsets),
        ),
    ]


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = _unpack_binary(rows["small"]).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = _unpack_binary(rows["large"]).view(np.int64)
    return counts


def _pack_binary(values: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array with one element per pair of consecutive byte offsets."""
    offsets = pa.array(byte_offsets, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [*offsets.buffers(), pa.py_buffer(values.tobytes())],
    )


def _unpack_binary(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)
