"""Utilities for running vectorized code in Spark tasks, on small slices of text to bound worker memory usage."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from math import inf
from pathlib import Path
from threading import Thread
from time import monotonic, sleep
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import cabstand
from cabstand.workspace import create_temp_folder

# Intermediate arrays use roughly 30 times as much memory as the input slice.
SLICE_BYTES = 2**21
IDLE_SECONDS = 4

T = TypeVar("T")
_worker_cache: dict[tuple, tuple[object, float]] = {}


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, whether or not it is installed there."""
    _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    package_dir = Path(cabstand.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which Spark already distributes.
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = (
        create_temp_folder(SparkSession.active(), "library") / "cabstand-workers.zip"
    )
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.path)


@contextmanager
def while_in_use(build: Callable[[bytes], T], content: bytes) -> Iterator[T]:
    """Yield ``build(content)``, cached across tasks and evicted after ``IDLE_SECONDS`` of inactivity.

    Spark reuses Python workers, so eviction frees memory for later jobs.
    """
    key = build, content
    value, _ = _worker_cache.get(key) or (build(content), None)
    if key not in _worker_cache:
        Thread(target=_evict_when_idle, args=(key,), daemon=True).start()
    _worker_cache[key] = value, inf
    try:
        yield value
    finally:
        _worker_cache[key] = value, monotonic()


def _evict_when_idle(key: tuple) -> None:
    sleep(IDLE_SECONDS)
    while key in _worker_cache and monotonic() < _worker_cache[key][1] + IDLE_SECONDS:
        sleep(IDLE_SECONDS / 8)
    _worker_cache.pop(key, None)
    gc.collect()
    pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group rows into contiguous slices whose ``sizes`` sum to about ``limit``. Individual rows are never split."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def slice_rows(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts or lists into slices of about ``slice_bytes`` using ``slice_by_size``."""
    if pa.types.is_list(values.type):
        return slice_by_size(
            pc.list_value_length(values).fill_null(0).to_numpy(), slice_bytes // 4
        )
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), slice_bytes)


def make_arrow_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``compute`` to a text or list column one slice at a time."""
    distribute_package(spark)

    @arrow_udf(returns)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_rows(batch, slice_bytes):
                yield compute(batch[rows])

    return map_slices
