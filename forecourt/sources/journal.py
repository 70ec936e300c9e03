"""A journal of checkpointed results that lets an interrupted job resume."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.storage import (
    exists,
    is_finished,
    mark_finished,
    output_folder,
    read_bytes,
    write_bytes,
)

_ARRAYS_FILE = "arrays.npz"
# Keep row groups small: one row can hold megabytes of trees, and readers and writers buffer a whole row group.
_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


def entry_name(kind: str, *inputs: object) -> str:
    """Build a cache key from all of a result's inputs, so it is never reused for different data or settings."""
    return f"{kind}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]}"


@dataclass(frozen=True)
class Journal:
    """A checkpoint store. Each entry is a subfolder holding a table or arrays, valid only once marked finished."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> Journal:
        """Open the journal in ``folder``, or by default create a temporary one for the application's lifetime."""
        return cls(spark, output_folder(spark, folder))

    def __contains__(self, entry: str) -> bool:
        return is_finished(self.spark, f"{self.folder}/{entry}")

    def table(self, entry: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{entry}")

    def record_table(self, entry: str, compute: Callable[[], DataFrame]) -> None:
        """Compute and store a table, unless the entry is already committed."""
        if entry not in self:
            compute().write.mode("overwrite").options(**_PARQUET_OPTIONS).parquet(
                f"{self.folder}/{entry}"
            )
            mark_finished(self.spark, f"{self.folder}/{entry}")

    def arrays(self, entry: str) -> list[np.ndarray]:
        with np.load(
            io.BytesIO(read_bytes(self.spark, f"{self.folder}/{entry}/{_ARRAYS_FILE}"))
        ) as archive:
            return list(archive.values())

    def record_arrays(
        self, entry: str, compute: Callable[[], Iterable[np.ndarray]]
    ) -> None:
        """Compute and store arrays that fit in driver memory, unless the entry is already committed."""
        if entry not in self:
            archive = io.BytesIO()
            np.savez_compressed(archive, *compute())
            write_bytes(
                self.spark, f"{self.folder}/{entry}/{_ARRAYS_FILE}", archive.getvalue()
            )
            mark_finished(self.spark, f"{self.folder}/{entry}")

    def copy(self, entry: str, target: Journal) -> None:
        if exists(self.spark, f"{self.folder}/{entry}/{_ARRAYS_FILE}"):
            target.record_arrays(entry, lambda: self.arrays(entry))
        else:
            target.record_table(entry, lambda: self.table(entry))
