"""Corpus table schemas and loading, the train/holdout split, and training data sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_NUM_FOLDS = 5


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(dataset_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for whether `doc_id` is in the 20% holdout set. Null IDs are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(True)
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, independent of partitioning and row order.

    Rows whose hash is far above the expected cutoff are filtered out before the shuffle.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / float(1 << 53)
    candidates_df = df.filter(
        normalized_hash < 4 * max_rows / max(df.count(), 1)
    ).distinct()
    return candidates_df.orderBy(normalized_hash).limit(max_rows)
