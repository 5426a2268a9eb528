"""Text utilities for Spark columns and for Arrow arrays inside tasks."""

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import translate

# Text processing needs tens of bytes of memory per input byte, so tasks use slices of this size.
_SLICE_BYTES = 4 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the size of the Arrow batches sent to Python workers. Results are unaffected.

    Workers are reused and retain the memory allocated for their largest batch, so across a chain
    of operators the default size adds up to hundreds of megabytes per core.
    """
    spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def iter_slices(values: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``values``, each at most ``max_bytes`` or a single value."""
    if len(values) < 2 or values.nbytes <= max_bytes:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and invalid UTF-8 as U+FFFD."""
    return (text.decode(errors="replace") for text in as_bytes(texts))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the index of each one's source text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return points, np.repeat(np.arange(len(texts), dtype=np.int32), lengths)


def in_categories(points: np.ndarray, *prefixes: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with any of ``prefixes``."""
    lookup = np.bincount(points) > 0
    for point in np.flatnonzero(lookup):
        lookup[point] = unicodedata.category(chr(point)).startswith(prefixes)
    return lookup[points]
