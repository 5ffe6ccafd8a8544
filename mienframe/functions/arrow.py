"""The image and tensor column types, and the Arrow functions that hand them to NumPy.

Spark runs a function applied straight to another's result in the same Python worker. A chain
like decode, transform, network is therefore one stage, and its 600 KB tensors never reach the
JVM. Rows arrive and results leave in small batches, so memory does not grow with a task's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    StructField,
    StructType,
)

from mienframe.functions.expressions import ColumnOrName
from mienframe.session import ARROW_BATCH_BYTES, limit_arrow_batches, ship_package

# One byte per value, row by row, each pixel as grey or as red, green, blue.
IMAGE_SCHEMA = (
    StructType()
    .add("height", IntegerType())
    .add("width", IntegerType())
    .add("channels", IntegerType())
    .add("data", BinaryType())
)

# Channel by channel, then row by row.
TENSOR_SCHEMA = (
    StructType()
    .add("channels", IntegerType())
    .add("height", IntegerType())
    .add("width", IntegerType())
    .add("data", ArrayType(FloatType()))
)

# The tensors of a mini-batch, one after the other.
TENSOR_STACK_SCHEMA = StructType([StructField("count", IntegerType()), *TENSOR_SCHEMA])

# So many tensors at a time still fit the processor's caches.
IMAGE_BATCH_SIZE = 8


def map_arrow_batches(
    name: str,
    function: Callable[..., Iterable[pa.Array]],
    returns: DataType | str,
    *columns: ColumnOrName,
) -> Column:
    """Apply ``function`` to each Arrow batch; it may answer in several smaller arrays."""

    def of_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from function(batch)

    def of_several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield from function(*arrays)

    run = of_one if len(columns) == 1 else of_several
    run.__name__ = name
    spark = SparkSession.active()
    ship_package(spark)
    limit_arrow_batches(spark)
    return arrow_udf(run, returns)(*columns)


def per_row(
    name: str, function: Callable, returns: DataType | str, *columns: ColumnOrName
) -> Column:
    """Apply ``function`` to each row, with images and tensors as NumPy arrays.

    A null in the first column gives a null result.
    """
    returns = DataType.fromDDL(returns) if isinstance(returns, str) else returns
    arrow_type = to_arrow_type(returns)

    def run(*arrays: pa.Array) -> Iterator[pa.Array]:
        results, size = [], 0
        for first, *others in zip(*map(unpack, arrays)):
            results.append(None if first is None else function(first, *others))
            size += _size_in_bytes(first) + _size_in_bytes(results[-1])
            if size >= ARROW_BATCH_BYTES:
                yield _to_arrow_array(results, arrow_type)
                results, size = [], 0
        if results:
            yield _to_arrow_array(results, arrow_type)

    return map_arrow_batches(name, run, returns, *columns)


def _size_in_bytes(value: object) -> int:
    return (
        len(value) if isinstance(value, (str, bytes)) else getattr(value, "nbytes", 0)
    )


def _is_image_type(arrow_type: pa.DataType) -> bool:
    layouts = IMAGE_SCHEMA.names, TENSOR_SCHEMA.names, TENSOR_STACK_SCHEMA.names
    return pa.types.is_struct(arrow_type) and arrow_type.names in layouts


def unpack(array: pa.Array) -> Iterable:
    """A column's values; images and tensors are read-only NumPy views of the Arrow memory."""
    if pa.types.is_list(array.type) and _is_image_type(array.type.value_type):
        return (
            list(unpack(value.values)) if value.is_valid else None for value in array
        )
    if not _is_image_type(array.type):
        return (value.as_py() for value in array)
    *axes, data = array.flatten()
    return map(_view, data, zip(*(axis.to_pylist() for axis in axes)))


def _view(data: pa.Scalar, shape: tuple[int, ...]) -> np.ndarray | None:
    if not data.is_valid:
        return None
    if pa.types.is_list(data.type):
        return data.values.to_numpy().reshape(shape)
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(shape)


def _to_arrow_array(values: list, arrow_type: pa.DataType) -> pa.Array:
    if not _is_image_type(arrow_type):
        return pa.array(values, arrow_type)
    is_image = arrow_type.names == IMAGE_SCHEMA.names
    blank = np.empty((0, 0, 0), np.uint8 if is_image else np.float32)
    arrays = [blank if value is None else value for value in values]
    if is_image:
        data = pa.array([array.tobytes() for array in arrays], pa.binary())
    else:
        offsets = np.cumsum([0] + [array.size for array in arrays], dtype=np.int32)
        flat = (
            arrays[0].ravel() if len(arrays) == 1 else np.concatenate(arrays, axis=None)
        )
        data = pa.ListArray.from_arrays(offsets, flat)
    axes = [
        pa.array(axis, pa.int32()) for axis in zip(*(array.shape for array in arrays))
    ]
    nulls = pa.array([value is None for value in values])
    return pa.StructArray.from_arrays(
        [*axes, data], fields=list(arrow_type), mask=nulls
    )


def pack_floats(vector: ColumnOrName) -> Column:
    """Equally long ``array<float>`` values, none of them null, as bytes that :func:`stack` reads.

    Spark hands an array to Python item by item but bytes all at once, which saves about a third
    of the time of each pass over a cached table.
    """

    def run(vectors: pa.Array) -> Iterator[pa.Array]:
        yield pa.array(map(np.ndarray.tobytes, stack_vectors(vectors)), pa.binary())

    return map_arrow_batches("pack_floats", run, "binary", vector)


def stack_vectors(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix, leaving out the nulls."""
    if pa.types.is_binary(vectors.type):
        (joined,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(vectors)], vectors), b""
        )
        return np.frombuffer(joined.as_buffer(), np.float32).reshape(len(vectors), -1)
    lengths = vectors.value_lengths().drop_null().unique().to_pylist()
    if len(lengths) != 1:
        raise ValueError(f"A model needs vectors of one length, not of {lengths}.")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, *lengths)


def _iter_input_batches(array: pa.Array) -> Iterator[np.ndarray]:
    if not _is_image_type(array.type):
        yield stack_vectors(array)
        return
    present = (picture for picture in unpack(array) if picture is not None)
    for _, alike in groupby(present, np.shape):
        yield from map(np.stack, batched(alike, IMAGE_BATCH_SIZE))


def apply_network(
    inputs: ColumnOrName,
    network: Callable[[np.ndarray], np.ndarray],
    item_type: str = "double",
) -> Column:
    """Run images, tensors or feature vectors through a model, giving one vector per row.

    ``network`` is any callable from a stack of inputs to a matrix. Null inputs give null.
    """
    dtype = {"float": np.float32, "double": np.float64}[item_type]

    def run(batch: pa.Array) -> Iterator[pa.Array]:
        n_present = len(batch) - batch.null_count
        if n_present == 0:
            yield pa.nulls(len(batch), pa.list_(pa.from_numpy_dtype(dtype)))
            return
        answers = [network(group) for group in _iter_input_batches(batch)]
        outputs = np.concatenate(answers, dtype=dtype).reshape(n_present, -1)
        ends = (
            np.cumsum(batch.is_valid().to_numpy(zero_copy_only=False))
            * outputs.shape[1]
        )
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        yield pa.ListArray.from_arrays(offsets, outputs.ravel(), mask=batch.is_null())

    return map_arrow_batches("apply_network", run, f"array<{item_type}>", inputs)
