"""Running Python inside tasks, which this library only does on Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_CHUNK_BYTES = 2**20


def register_pickle_by_value(function: Callable) -> Callable:
    """Make the function's module travel with the tasks that call it, so executors need no copy of the library."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def apply_to_batches(
    function: Callable[[list], Iterable], column: Column | str, result_type: DataType
) -> Column:
    """A column of what ``function`` yields, one result per value, for each piece of a batch of ``column``.

    Python objects take several times the room of Arrow's values, so only ``PIECE_BYTES`` are converted at a time.
    """
    function, pieces = register_pickle_by_value(function), register_pickle_by_value(
        _pieces
    )
    arrow_type = to_arrow_type(result_type)

    def on_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(list(function(piece.to_pylist())), arrow_type)
                for piece in pieces(values)
            ]
        )

    on_batch.__name__ = function.__name__
    # The result is repeatable. The flag only keeps Catalyst from copying the call into later filters,
    # which would run it twice for every row.
    return F.arrow_udf(on_batch, result_type).asNondeterministic()(column)


def _pieces(values: pa.Array) -> Iterator[pa.Array]:
    """The values in order, in slices of at most ``PIECE_BYTES`` or of a single larger value."""
    if len(values) <= 1 or values.nbytes <= MAX_CHUNK_BYTES:
        yield values
    else:
        yield from _pieces(values[: len(values) // 2])
        yield from _pieces(values[len(values) // 2 :])
