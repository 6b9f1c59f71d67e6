"""Apply NumPy and Arrow kernels to a column in bounded slices to limit task memory usage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.memory import release_freed_memory

SLICE_BYTES = 2**21
SLICE_ROWS = 2**11
# Just under four slices. Spark defaults to 64 MB, and a Python worker holds several copies.
ARROW_BATCH_BYTES = 2**23 - 2**18

Kernel = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray | list]]


def sanitize_text(name: str = "text") -> Column:
    """Prepare text for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def apply_kernel(
    df: DataFrame, source: Column, kernel: Kernel, columns: str, slice_scale: int = 1
) -> DataFrame:
    """Run a kernel on slices of ``source`` and add the outputs named in the ``columns`` DDL schema.

    Only ``source`` is sent to Python, so other columns may have any type. Existing columns with the
    same names are overwritten. Each task gets its own copy of the kernel, so it may keep a cache.
    As a side effect, the session's Arrow batch size is capped at ``ARROW_BATCH_BYTES``.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_schema(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        for batch_slice in iter_slices(batches, slice_scale):
            values = kernel(batch_slice)
            arrays = [
                _to_arrow_array(values[field.name], field.type) for field in fields
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_freed_memory()

    result_col = temp_column_name()
    # Wrap the UDF in a generator to block filter pushdown, which would run the kernel twice.
    result_expr = explode(F.array(arrow_udf(compute, schema)(source)))
    output_cols = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, result_expr).withColumns(output_cols).drop(result_col)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def iter_slices(arrays: Iterable[pa.Array], scale: int = 1) -> Iterator[pa.Array]:
    """Yield array slices within the row and byte limits. An oversized value gets its own slice.

    Callers that use little memory per input byte can raise the limits with ``scale``.
    """
    max_bytes = scale * SLICE_BYTES
    max_rows = scale * SLICE_ROWS
    for array in arrays:
        offsets = sizes_to_offsets(_byte_sizes(array))
        start = 0
        while start < len(array):
            rows_in_budget = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_in_budget, 1, max_rows))
            yield array.slice(start, num_rows)
            start += num_rows


def _byte_sizes(array: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(array.type):
        return np.full(len(array), array.type.byte_width)
    if pa.types.is_struct(array.type):
        return sum(map(_byte_sizes, array.flatten()))
    if pa.types.is_nested(array.type):
        return array.value_lengths().to_numpy() * array.type.value_type.byte_width
    return pc.binary_length(array).to_numpy()


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
