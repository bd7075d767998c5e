"""Helpers for processing Arrow batches in slices that keep Python worker memory bounded."""

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2**19
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a size.

    The JVM and Python each hold several off-heap copies of a batch, which can reach 64 MiB by default.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def freeze_gc_objects() -> None:
    """Exclude a worker's imported objects from the garbage collection that Spark runs after each task."""
    if not gc.get_freeze_count():
        gc.freeze()


def iter_bounded_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` bytes of `column`, not counting each slice's last row."""
    freeze_gc_objects()
    # Workers are reused and would otherwise retain the peak memory allocated by earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        if batch.num_rows:
            offsets = sizes_to_offsets(
                pc.binary_length(batch[column]).fill_null(0).to_numpy()
            )
            starts = np.flatnonzero(np.diff(offsets[:-1] // max_bytes, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. The input must not contain nulls."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `data` (any dtype), split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes(batch: pa.RecordBatch) -> bytes:
    """Serialise a record batch in the Arrow IPC stream format."""
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


def from_bytes(payload: bytes) -> pa.RecordBatch:
    """Deserialise a record batch from the output of `to_bytes`."""
    return pa.ipc.open_stream(payload).read_next_batch()
