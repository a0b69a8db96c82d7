"""Topic commands; `broker` is kafka://HOST:PORT[,...] or a directory of record files."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.topics import records
from tallymill.jobs.topics.database_load import DatabaseLoad
from tallymill.jobs.topics.pacing import PacedIntake
from tallymill.sources.database import database_from_url
from tallymill.streaming import control
from tallymill.streaming.brokers import RecordFiles, Subscription, broker_at
from tallymill.streaming.sources import read_file_stream

_TABLES = {
    "records": records.distinct_records,
    "counts": records.action_counts,
    "latest": records.latest_values,
    "joined": records.JoinedValues,
    "offsets": records.offset_audit,
}
TableKind = Literal[*_TABLES]


def decode_records(
    spark: SparkSession,
    broker: str,
    checkpoint: str,
    *,
    topics: Sequence[str],
    group: str | None = None,
    folder: str | None = None,
    interval: str = "1 second",
    drain: bool = False,
) -> StreamingQuery:
    """Read topics from kafka://HOST:PORT or a directory as text, and print or save each batch."""
    stream = broker_at(broker, group=group).subscribe(
        spark, Subscription(topics), checkpoint
    )
    sink = control.to_files(folder) if folder else control.to_console()
    return control.start(
        records.decode(stream), sink, checkpoint, None if drain else interval
    )


def consume(
    spark: SparkSession,
    kind: TableKind,
    broker: str,
    store: str,
    topics: Sequence[str] = (),
    pattern: str | None = None,
    from_latest: bool = False,
    seek: Sequence[str] = (),
    group: str | None = None,
    partitions: Sequence[str] = (),
    max_records: int | None = None,
    interval: str = "1 second",
    drain: bool = False,
) -> StreamingQuery:
    """Consume topics from kafka://HOST:PORT or a directory into a table, exactly once.

    --seek takes PARTITION=OFFSET. Three options are for Kafka only: --group, --partitions
    (TOPIC=COUNT, needed to seek) and --max-records (per batch).
    """
    start_offsets = {
        int(partition): offset
        for partition, offset in _parse_int_settings(seek).items()
    }
    source = broker_at(
        broker,
        group=group,
        partitions=_parse_int_settings(partitions),
        max_records_per_batch=max_records,
    )
    stream = source.subscribe(
        spark, Subscription(topics, pattern, from_latest, start_offsets), store
    )
    return _TABLES[kind](spark, store).start(stream, None if drain else interval)


def take_in_backlog(
    spark: SparkSession,
    kind: TableKind,
    archive: str,
    store: str,
    rate: int,
    seconds: int = 1,
) -> None:
    """Backfill a table from record files, limited to `rate` records per second per partition."""
    PacedIntake(
        spark, RecordFiles(archive), _TABLES[kind](spark, store), rate, seconds
    ).drain()


def load_topic(
    spark: SparkSession,
    broker: str,
    topic: str,
    url: str,
    table: str,
    properties_file: str | None = None,
    partitions: int | None = None,
    interval: str = "1 second",
    drain: bool = False,
) -> StreamingQuery:
    """Load a topic exactly once into the database at a JDBC URL, which also stores the offsets.

    --properties-file is a JSON object of connection properties, such as user and password.
    --partitions is the topic's partition count, required to resume from Kafka after a restart.
    """
    source = broker_at(broker, partitions={topic: partitions} if partitions else {})
    loader = DatabaseLoad(spark, database_from_url(url, properties_file), table, topic)
    return loader.start(source, None if drain else interval)


def read_consumed(spark: SparkSession, kind: TableKind, store: str) -> DataFrame:
    """Read the table that consume or take-in-backlog keeps."""
    return _TABLES[kind](spark, store).read()


def publish(
    spark: SparkSession,
    source: str,
    schema: str,
    broker: str,
    topic: str,
    checkpoint: str,
    interval: str = "1 second",
    drain: bool = False,
) -> StreamingQuery:
    """Publish incoming Parquet files to a topic; the schema's two columns are key and value."""
    stream = read_file_stream(spark, source, schema)
    encoded = records.encode(stream, topic, *stream.columns)
    sink = broker_at(broker).output()
    return control.start(encoded, sink, checkpoint, None if drain else interval)


def _parse_int_settings(settings: Sequence[str]) -> dict[str, int]:
    return {
        key: int(value) for key, value in (setting.split("=") for setting in settings)
    }
