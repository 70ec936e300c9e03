"""Run a Python parser over a column of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

_DOCUMENT_BATCH_SIZE = 16


def parse_each(
    text: Column, parse_fn: Callable[[str | None], dict], result_type: pa.StructType
) -> Column:
    """Parse each document into a struct with ``parse_fn``, replacing invalid UTF-8 bytes first.

    Parsed documents use far more memory than their source text, so they are returned to Spark in small
    batches regardless of the session's Arrow batch size.
    """

    @arrow_udf(from_arrow_type(result_type))
    def parse_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                yield pa.array(
                    list(
                        map(
                            parse_fn,
                            batch.slice(start, _DOCUMENT_BATCH_SIZE).to_pylist(),
                        )
                    ),
                    result_type,
                )

    return parse_documents(make_valid_utf8(text))
