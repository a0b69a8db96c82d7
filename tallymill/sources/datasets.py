"""Named datasets in a data folder, each stored as `<name>.parquet` (a file or a folder)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.plans.reuse import scratch_path
from tallymill.sources.folders import Folder
from tallymill.sources.text import read_lines, write_lines

_ARCHIVED_LINES_SCHEMA = "line_id bigint, line string"
_PAIRS_SCHEMA = "pair_key string, amount int"

SCHEMAS = {
    "access_log": _ARCHIVED_LINES_SCHEMA,
    "text_lines": _ARCHIVED_LINES_SCHEMA,
    "temperature_lines": _ARCHIVED_LINES_SCHEMA,
    "person_lines": _ARCHIVED_LINES_SCHEMA,
    "person_json": _ARCHIVED_LINES_SCHEMA,
    "db_users": "id bigint, name string, age int",
    "db_scores": "id bigint, score int",
    "class_scores": "name string, class_id bigint, score int",
    "left_pairs": _PAIRS_SCHEMA,
    "right_pairs": _PAIRS_SCHEMA,
    "socket_lines": "line_id bigint, received_at timestamp, line string",
    "topic_records": (
        "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, "
        "msg_time timestamp"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, which avoids schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def load_text_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's raw text files from its folder `<name>`.

    If the folder is missing, the files are first restored from the Parquet archive to a scratch path.
    """
    folder = f"{data_dir}/{name}"
    if not Folder(spark, folder).exists():
        folder = scratch_path(spark, name)
        write_lines(load(spark, data_dir, name), folder)
    return read_lines(spark, folder)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a list of parameters.

    Using Arrow embeds the rows in the plan as a local relation, so Spark knows their size and needs
    no Python worker to read them.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
