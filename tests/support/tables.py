"""Read and write directories of Parquet input tables without Spark."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


@dataclass(frozen=True)
class Tables:
    folder: Path

    @classmethod
    def create(cls, folder: Path, **rows: Iterable[dict]) -> Tables:
        """Create all input tables from the given rows. Omitted tables are empty and missing fields are null."""
        tables = cls(folder)
        for name in SCHEMAS:
            tables.add_file(name, rows.get(name, []))
        return tables

    @property
    def path(self) -> str:
        return str(self.folder)

    def add_file(self, name: str, rows: Iterable[dict]) -> None:
        columns = (column.split() for column in SCHEMAS[name].split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def rows(self, name: str) -> list[dict]:
        return self._arrow(name).to_pylist()

    def records(self, name: str) -> list[dict]:
        """Return the table's rows deduplicated by the first column, which must be an ID."""
        return list({next(iter(row.values())): row for row in self.rows(name)}.values())

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(name, self._arrow(name))
            return connection.sql(statement).to_arrow_table().to_pylist()

    def _arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")
