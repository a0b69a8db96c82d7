"""Streaming readers for socket and file sources."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources.datasets import SCHEMAS
from tallymill.streaming.feed import read_feed_stream

# Process a large backlog in batches of this size to limit reprocessing after a failure.
MAX_BYTES_PER_BATCH = 256 << 30
# By default, Spark silently skips a file that is moved in over a week after it was written.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream rows from files as they arrive in `path` and its subdirectories.

    Each batch is limited by `max_files` if set, otherwise by `max_bytes`, or unlimited if neither.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(path, file_format, schema)


def dataset_glob(data_dir: str, name: str) -> str:
    """Return a dataset's path as a glob, the only form in which a stream accepts a single file."""
    return f"{data_dir}/{{{name}}}.parquet"


def read_dataset_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the named dataset directly from `data_dir`."""
    return read_file_stream(spark, dataset_glob(data_dir, name), SCHEMAS[name])


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream each `line` of the text files at `path`, with the batch timestamp as `received_at`."""
    df = read_file_stream(spark, path, "value string", "text")
    return df.select(
        F.current_timestamp().alias("received_at"), F.col("value").alias("line")
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream each `line` from a socket, with its arrival time as `received_at`.

    Sockets are not replayable, so in-flight lines are lost on failure. If that matters, land them
    in files or a topic first.
    """
    df = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    return df.select(
        F.col("timestamp").alias("received_at"), F.col("value").alias("line")
    )


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines from socket://HOST:PORT, feed:LOCATION, or text files at any other path."""
    url = urlparse(source)
    if url.scheme == "socket":
        return socket_lines(spark, url.hostname, url.port)
    if url.scheme == "feed":
        return read_feed_stream(spark, source.removeprefix("feed:"))
    return read_text_stream(spark, source)
