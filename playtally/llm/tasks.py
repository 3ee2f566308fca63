"""Helpers for Python code that runs in Spark tasks. They keep memory usage low regardless of Arrow batch size."""

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Arrays = Iterator[pa.Array]
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``limit``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + limit, side="right")),
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    processor_factory: Callable[[], Callable[[Any], Any]], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies a processor to each text. ``processor_factory`` is called once per task."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = processor_factory()
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts)):
                yield pa.array(
                    [process(text) for text in texts[row_slice].to_pylist()], arrow_type
                )

    return F.arrow_udf(process_texts, spark_type)


class CharacterTable:
    """A lookup table that maps text to an integer array, caching the result of ``map_character`` per code point."""

    def __init__(self, map_character: Callable[[str], int]):
        self._rule = map_character
        self._known = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        values = self._known.take(code_points)
        if values.min(initial=0) < 0:
            uncached = np.unique(code_points[values < 0])
            self._known[uncached] = [
                self._rule(chr(code_point)) for code_point in uncached
            ]
            values = self._known.take(code_points)
        return values
