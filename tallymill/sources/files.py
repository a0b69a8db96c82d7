"""Parquet, ORC, JSON and CSV readers and writers that round-trip rows losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Quotes are doubled as in RFC 4180. An empty field is null, and a quoted one ("") is an empty string.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"}
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _CSV_DIALECT | _TIMESTAMP_OPTIONS,
}


def write_files(
    df: DataFrame, path: str, file_format: str = "parquet", append: bool = False
) -> None:
    """Write `df` to a new folder, or append to the folder if `append` is set. Never overwrites."""
    if file_format == "csv" and len(df.columns) == 1:
        (column,) = df.columns
        null_error = F.raise_error(
            "a lone null would be a blank line, which CSV readers skip"
        )
        df = df.select(F.coalesce(column, null_error).alias(column))
    mode = "append" if append else "errorifexists"
    df.write.save(path, file_format, mode, **_options(file_format))


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a folder. Parquet and ORC files embed their schema; pass `schema` for JSON and CSV."""
    options = _options(file_format)
    if file_format == "csv":
        # Spark reads even quoted strings as null if they equal `nullValue`, so use a unique sentinel.
        options = options | {"multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.load(path, file_format, schema, mode="FAILFAST", **options)


def _options(file_format: str) -> dict:
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; use {', '.join(FORMATS)}")
    return FORMATS[file_format]
