"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    exists,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    when,
)
from pyspark.sql.types import DataType

from merchlake.llm.arrays import lengths_to_offsets, iter_row_slices

BatchFunction = Callable[[pa.Array], pa.Array]

CHUNK_SIZE = 1 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_in_chunks(
    values: Column,
    func_factory: Callable[[], BatchFunction],
    return_type: DataType | str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply a vectorised function, built once per task by ``func_factory``, to a non-null string or array column.

    The function receives whole values in chunks of about ``chunk_size`` bytes or elements, so its memory usage is
    independent of Spark's batch size.
    """

    @arrow_udf(return_type)
    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for row_slice in iter_row_slices(
                lengths_to_offsets(sizes.to_numpy()), chunk_size
            ):
                yield func(batch[row_slice])
                # Workers are reused, and Arrow's pool would retain freed memory that NumPy needs in the next task.
                pa.default_memory_pool().release_unused()
        del func
        pa.default_memory_pool().release_unused()

    return chunked_udf(values)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value using binary search. Returns false if either is null."""
    bits = sequence(ceil(log2(greatest(array_size(sorted_array), lit(1)))), lit(0))

    def binary_search(target: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + F.pow(2, bit).cast("int")
            return when(get(sorted_array, next_index) <= target, next_index).otherwise(
                index
            )

        return get(sorted_array, aggregate(bits, lit(0), advance)) == target

    # Bind the value as a lambda argument so it is evaluated once rather than at every step.
    return exists(array(value), binary_search).eqNullSafe(True)
