"""Helpers for applying NumPy kernels to Arrow text columns in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gradewell.session import set_default_arrow_batch_size

SLICE_BYTES = 1 << 20


def iter_slices(
    *columns: pa.Array, size: int = SLICE_BYTES
) -> Iterator[list[pa.BinaryArray]]:
    """Yield consecutive slices of binary columns, about ``size`` bytes each, without splitting a row."""
    end_offsets = np.cumsum(
        sum(pc.binary_length(column).to_numpy() for column in columns)
    )
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(end_offsets // size)) + 1, len(end_offsets)]
    ):
        yield [column[start:stop].cast(pa.binary()) for column in columns]


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *texts: Column,
    size: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of the binary columns ``texts``, which must not contain nulls."""
    set_default_arrow_batch_size()

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*column_slices)
                for column_slices in iter_slices(*columns, size=size)
            ]
        )

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF call in each filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(*texts)


def each(texts: pa.Array) -> np.ndarray:
    """Convert the values to a NumPy array of Python objects; several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False)


def flatten_binary(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from concatenated bytes and offsets; the inverse of ``flatten_binary``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to offsets, starting at 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets([len(array) for array in arrays]), pa.int32()), values
    )


def to_struct_array(fields: Mapping[str, object]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
