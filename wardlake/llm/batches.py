"""Apply vectorised functions to text columns in size-bounded slices."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Keep slices small, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 256 * 1024
SLICE_ROWS = 1024


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    text_column: str = "text",
) -> DataFrame:
    """Apply `func` to each record batch slice. It must return a mapping of column names to arrays or lists."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[text_column]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def text_udf(
    func: Callable[[pa.Array], Any], return_type: str
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF from a function that takes a slice of texts and returns one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive size-bounded slices. A text larger than `SLICE_BYTES` gets its own slice and is never split."""
    offsets = group_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - group_offsets(counts)[group_ids]
