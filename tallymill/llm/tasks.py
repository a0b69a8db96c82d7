"""Helpers for running Arrow functions on text columns in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.arrays import to_flat_bytes, chunk_rows

SLICE_BYTES = 2 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split `texts` on row boundaries into slices of at most `slice_bytes` bytes.

    A text that exceeds the limit gets its own slice.
    """
    return (texts[rows] for rows in chunk_rows(to_flat_bytes(texts)[1], slice_bytes))


def map_text_batches(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to a text column as an Arrow UDF.

    `function` receives arrays of UTF-8 bytes with no nulls. It is called on one slice at a time,
    so its working memory does not depend on Spark's batch size.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text_slice in iter_text_slices(texts, slice_bytes):
            results.append(function(text_slice))
            # Arrow's pool would otherwise retain freed memory that other executor processes need.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results or [function(texts)])

    return F.arrow_udf(process_batch, return_type)(to_utf8_bytes(text))


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls `build` once per worker and caches the result.

    `build` is broadcast along with everything it references, so the caller must ensure that its
    serialized size is bounded.
    """
    broadcast_cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_or_build() -> Built:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_build
