"""Apply vectorised functions to text columns in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duetally.llm.documents import temp_column_name
from duetally.llm.ragged import lengths_to_offsets, run_start_mask

# Intermediate arrays are tens of times larger than the text, so limit the bytes processed at once.
SLICE_BYTES = 1 << 19


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an array without nulls into slices of about `target_bytes`, never splitting a value."""
    start_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(run_start_mask(start_offsets // target_bytes)),
        len(values),
    ]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns that `batch_fn` computes from a non-null string or binary column.

    batch_fn takes an Arrow array and returns one sequence of the same length per new column. Only
    input_col is sent to the Python worker. New columns replace existing ones of the same name.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch):
                results = zip(batch_fn(batch[batch_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # The worker may now sit idle while the executor needs the memory for other tasks.
        pa.default_memory_pool().release_unused()

    # Marked non-deterministic only so that Catalyst does not duplicate the call in later filters.
    batch_udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, batch_udf(input_col))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)
