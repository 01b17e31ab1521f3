"""Helpers for running vectorised Arrow UDFs over text in batches of a few megabytes."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

SLICE_BYTES = 2 * 1024 * 1024


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``compute`` on aligned slices of its input columns.

    The first column must contain non-null strings or token id lists, and determines the slice boundaries.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0]):
                yield compute(*(column[row_slice] for column in columns))

    add_package_to_worker_path(spark)
    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and evaluates it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a getter that calls ``build(*arguments)`` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        if "result" not in broadcast.value:
            broadcast.value["result"] = build(*broadcast.value["arguments"])
        return broadcast.value["result"]

    return get_or_build


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to the ``PYTHONPATH`` of Python workers.

    Workers without access to the checkout need the package installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*paths, str(Path(__file__).resolve().parents[2])])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` bytes or token ids. An oversized row gets its own slice, unsplit."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    offsets = lengths_to_offsets(lengths.to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous UTF-8 bytes and offsets of a string array. The array must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffer`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_byte_strings(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
