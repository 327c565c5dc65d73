"""Process rows that each represent a large unit of work, such as a file or a group of documents."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_ROWS_PER_BATCH = 128


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and stream the resulting tuples."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_struct_array()
            for result in func(**row.as_py())
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
