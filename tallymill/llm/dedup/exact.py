"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one bucket. Each level splits the buckets by the next digit (a chunk of
bytes) until a bucket holds a single document or its texts are fully consumed. Raw bytes are
compared, so hash collisions cannot cause false duplicates.

Most documents are unique after the first digit, and only the rest proceed to the next level. The
digit width grows 8x per level, so long duplicates need few levels. Bucket counts are pre-aggregated
before the shuffle, and buckets skewed by row count or byte size are split when the counts are
joined back to the rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tasks import to_utf8_bytes
from tallymill.operators.joins import join
from tallymill.plans.reuse import saved

FIRST_DIGIT_BYTES = 256
_DIGIT_GROWTH_FACTOR = 8
_MAX_DIGIT_BYTES = 1 << 20
_DIGIT_KEY = ["bucket", "digit"]
# For skew detection, this many bytes of text count as one additional row.
_BYTES_PER_ROW = 1024


def mark_duplicates(
    docs: DataFrame, first_digit_bytes: int = FIRST_DIGIT_BYTES
) -> DataFrame:
    """Flag duplicates, replacing the `text` column with `keep_id`, `group_size` and `kept`.

    Among rows with identical text, the one with the largest `doc_id` is kept. Null text equals the
    empty string, and null IDs sort lowest. If rows tie, exactly one is kept. Input columns with the
    same names as the new columns are overwritten.
    """
    marked = F.col("fields")
    for name in ("keep_id", "group_size", "kept"):
        marked = marked.withField(name, F.col(name))
    resolved_df = _radix_partition(docs, first_digit_bytes, keep_text=False)
    return resolved_df.select(marked.alias("marked")).select("marked.*")


def drop_duplicates(
    docs: DataFrame, first_digit_bytes: int = FIRST_DIGIT_BYTES
) -> DataFrame:
    """Return the rows that `mark_duplicates` flags as `kept`, with all columns unchanged."""
    deduplicated_df = _radix_partition(docs, first_digit_bytes, keep_text=True).filter(
        "kept"
    )
    record = F.col("fields").withField("text", F.col("head").cast("string"))
    return deduplicated_df.select(*(record[name].alias(name) for name in docs.columns))


def _radix_partition(docs: DataFrame, digit_bytes: int, keep_text: bool) -> DataFrame:
    """Return each row's `fields` and deduplication result.

    Each text is carried as `head` (the prefix already compared), `digit` and `rest`, so no byte is
    shuffled twice within a level. With `keep_text`, the final `head` of a kept row holds its full
    text as bytes. `head` stays null if the text is null or is not needed in the output.
    """
    if digit_bytes < 1:
        raise ValueError("first_digit_bytes must be positive")
    fields = F.struct("*").dropFields("text").alias("fields")
    head = F.when(F.col("text").isNotNull() & F.lit(keep_text), F.lit(b"")).alias(
        "head"
    )
    pending_df = docs.select(
        "doc_id", fields, head, to_utf8_bytes("text").alias("rest")
    )
    pending_df = pending_df.withColumns({"bucket": F.lit(0), "row": F.lit(0)})
    resolved_dfs = []
    while True:
        level_df = saved(
            _split_buckets(pending_df, digit_bytes, is_first=not resolved_dfs),
            "radix-level",
        )
        resolved_dfs.append(level_df.filter(F.col("kept").isNotNull()))
        pending_df = level_df.filter(F.col("kept").isNull()).select(*pending_df.columns)
        if not pending_df.count():
            return reduce(DataFrame.unionByName, resolved_dfs)
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)


def _split_buckets(df: DataFrame, digit_bytes: int, is_first: bool) -> DataFrame:
    """Split each `bucket` by one digit. `kept` stays null for rows that need another level."""
    digit = F.substring("rest", 1, digit_bytes)
    rest = F.substr("rest", F.lit(digit_bytes + 1))
    df = df.withColumns({"digit": digit, "rest": rest})
    joined_df = _join_shared_buckets(
        df, saved(_find_shared_buckets(df), "radix-buckets")
    )

    is_unique = F.col("size").isNull()
    # The first level assigns the tie-breaking row IDs, so it cannot resolve duplicate groups yet.
    is_exhausted = (F.length("digit") < digit_bytes) & F.lit(not is_first)
    is_kept = F.when(is_unique, True).when(
        is_exhausted, F.col("row") == F.col("last.row")
    )
    head = F.concat("head", "digit")
    return joined_df.select(
        "doc_id",
        "fields",
        F.when(is_kept.isNull(), head)
        .when(is_kept, F.concat(head, "rest"))
        .alias("head"),
        F.when(is_kept.isNull(), F.col("rest")).alias("rest"),
        F.col("child").alias("bucket"),
        F.monotonically_increasing_id().alias("row"),
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("last.doc_id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        is_kept.alias("kept"),
    )


def _find_shared_buckets(df: DataFrame) -> DataFrame:
    """Return each `child` bucket that has multiple rows, with its `size`, `weight` and `last` row."""
    text_bytes = sum(F.zeroifnull(F.length(name)) for name in ("head", "digit", "rest"))
    stats_df = df.groupBy(*_DIGIT_KEY).agg(
        F.count("*").alias("size"),
        F.sum(1 + text_bytes / _BYTES_PER_ROW).alias("weight"),
        F.max(F.struct("doc_id", "row")).alias("last"),
    )
    return stats_df.filter(F.col("size") > 1).withColumn(
        "child", F.monotonically_increasing_id()
    )


def _join_shared_buckets(df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Left-join each row to its multi-row bucket in `buckets_df`."""
    # The hot key list is broadcast, so identify buckets by a hash instead of their wide digits.
    df, buckets_df = (
        side.withColumn("route", F.xxhash64(*_DIGIT_KEY)) for side in (df, buckets_df)
    )
    return join(
        df,
        buckets_df,
        ["route", *_DIGIT_KEY],
        "left",
        right_is_unique=True,
        may_broadcast=False,
        left_weights=buckets_df.select("route", "weight"),
    )
