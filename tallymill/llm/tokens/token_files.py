"""Read and write a corpus as compressed token id files sorted by `doc_id`.

The output folder contains `shard` files under `shards/` and a Parquet `manifest` with one row per
file. Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    to_flat_bytes,
    list_offsets,
    chunk_rows,
    to_binary,
    to_lists,
)
from tallymill.llm.tasks import cache_per_worker, to_utf8_bytes
from tallymill.llm.tokens.bpe import Codec, LibraryCodec
from tallymill.llm.tokens.pfor import PERCENTILE
from tallymill.llm.tokens.shard import ShardReader, ShardWriter
from tallymill.llm.tokens.vocabulary import read_definition
from tallymill.plans.sizing import shuffle_partitions
from tallymill.sources.folders import Folder

TOKENS_PER_SHARD = 1 << 26
_TOKENS_PER_READ = 1 << 19
# Writers don't accumulate results, so they can afford a larger piece cache. The whole cache is
# scanned for each text slice, so slices are also larger to amortize the cost.
_CACHE_BYTES, _SLICE_BYTES = 32 << 20, 4 << 20
_MANIFEST_SCHEMA = (
    "range_no int, shard_no int, file string, n_documents bigint, n_tokens bigint"
)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = PERCENTILE,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Encode each row's `text` with the `tokenizers` library, append `end_id`, and write the ids.

    `folder` must be new and accessible to all executors through `pyarrow.fs`. A shard is closed
    once it reaches `tokens_per_shard` ids; documents never span shards. Null text is treated as
    empty, and null `doc_id` values sort first. Rows with a duplicate `doc_id` are all written, in
    an order determined only by their text.
    """
    spark = docs_df.sparkSession
    shards_dir = Folder(spark, f"{folder}/shards")
    shards_dir.create()
    codec_factory = partial(LibraryCodec, read_definition(tokenizer_file), _CACHE_BYTES)
    write_partition = partial(
        _write_range,
        uri=shards_dir.escaped_uri,
        codec=cache_per_worker(spark, codec_factory),
        end_id=end_id,
        percentile=percentile,
        tokens_per_shard=tokens_per_shard,
    )
    # Sort before encoding, since Spark reads its input twice to determine range boundaries.
    # The two salt columns let a skewed `doc_id` span multiple partitions.
    salt_cols = {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    salted_df = docs_df.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).withColumns(salt_cols)
    partitioned_df = salted_df.repartitionByRange(
        shuffle_partitions(spark), "doc_id", *salt_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "hash").select(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set.
    Only the manifest (one row per file) is moved to a single partition for the cumulative sum.
    """
    preceding_window = Window.orderBy("range_no", "shard_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files_df = manifest_df.select(
        "file", F.zeroifnull(F.sum("n_tokens").over(preceding_window)).alias("start")
    )
    shards_dir = Folder(spark, f"{folder}/shards")
    read_partition = partial(
        _read_shards, uri=shards_dir.escaped_uri, as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
    return files_df.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _write_range(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    codec: Callable[[], Codec],
    end_id: int,
    percentile: float,
    tokens_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    slice_bytes = min(_SLICE_BYTES, tokens_per_shard)
    chunks = (
        batch[rows]
        for batch in batches
        for rows in chunk_rows(to_flat_bytes(batch["text"])[1], slice_bytes)
    )
    for shard_no, first_chunk in enumerate(chunks):
        file_name = f"{partition_id:06}-{shard_no:04}-{uuid.uuid4().hex}.pfor"
        with fs.open_output_stream(f"{folder}/{file_name}") as sink:
            writer = ShardWriter(sink, percentile)
            for chunk in chain([first_chunk], chunks):
                writer.add(
                    chunk["doc_id"],
                    _append_end_token(codec().encode(chunk["text"]), end_id),
                )
                if writer.n_tokens >= tokens_per_shard:
                    break
            writer.finish()
        manifest_row = {
            "range_no": np.int32(partition_id),
            "shard_no": np.int32(shard_no),
            "file": file_name,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([manifest_row])


def _append_end_token(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = list_offsets(token_ids)
    ids = np.insert(token_ids.flatten().to_numpy(), offsets[1:], end_id)
    return to_lists(ids, offsets + np.arange(len(offsets)))


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as source:
            reader = ShardReader(source)
            for rows in chunk_rows(reader.offsets, _TOKENS_PER_READ):
                offsets = reader.offsets[rows.start : rows.stop + 1]
                ids, relative_offsets = (
                    reader.read(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                if as_bytes:
                    token_ids = to_binary(ids, relative_offsets * ids.itemsize)
                else:
                    token_ids = to_lists(ids.astype(np.int32), relative_offsets)
                columns = {
                    "doc_id": reader.doc_ids[rows],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_ids,
                }
                yield pa.record_batch(columns)
