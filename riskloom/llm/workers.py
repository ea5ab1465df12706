"""Helpers for running vectorised code on size-bounded Arrow batches in Spark's Python workers."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import riskloom
from riskloom.sources.folders import resolve_output_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 4 * 2**20

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(riskloom.__file__).parent
    # If the package is not a directory, it was submitted as an archive that executors already have.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        target = resolve_output_folder(spark, None) / f"riskloom-{uuid.uuid4().hex}.zip"
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[..., Batches], schema: StructType | str, **kwargs
) -> DataFrame:
    """Apply ``function(batches, **kwargs)`` to each partition's Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(function, **kwargs), schema)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of chunks whose size, excluding their last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    chunk_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges_by_size(sizes, SLICE_BYTES):
            yield batch.slice(start, stop - start)


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the value offsets and data bytes of a string or binary array that has no nulls."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` in a zero-copy binary array, split at ``offsets`` given in elements."""
    byte_offsets = pa.array(offsets.astype(np.int64) * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open an output stream to a new file in a folder shared by all executors."""
    filesystem, folder = _resolve_filesystem(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file in a shared folder for random-access reads."""
    filesystem, folder = _resolve_filesystem(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
