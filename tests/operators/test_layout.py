import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallymill.operators.layout import compact, rebalance
from tallymill.operators.metrics import observe_output
from tests.helpers import row_multiset, collect_rows


def test_rebalance_distributes_skewed_input_evenly(spark):
    skewed_df = spark.range(0, 296, 1, 1).union(spark.range(296, 300, 1, 4))
    result = rebalance(skewed_df, 3)
    shards = result.rows.rdd.glom().collect()

    assert (result.shards_before, result.shards_after) == (5, 3)
    assert [{row.shard for row in shard} for shard in shards] == [{0}, {1}, {2}]
    assert all(95 <= len(shard) <= 105 for shard in shards)
    assert row_multiset(result.rows.drop("shard")) == row_multiset(
        (n, max(0, n - 295)) for n in range(300)
    )


@pytest.mark.parametrize(("limit", "most_files"), [(1, 1), (3, 3), (50, 5)])
def test_compaction_does_not_increase_file_count_or_modify_source(
    spark, tmp_path, limit, most_files
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    spark.range(100, numPartitions=5).write.parquet(str(source))
    source_snapshot = {file: file.read_bytes() for file in source.iterdir()}

    compacted_df = compact(spark, str(source), str(target), limit)

    assert row_multiset(compacted_df) == row_multiset(zip(range(100)))
    assert 1 <= len(list(target.glob("*.parquet"))) <= most_files
    assert {file: file.read_bytes() for file in source.iterdir()} == source_snapshot


def test_compaction_rejects_existing_target(spark, folder):
    spark.range(3).write.parquet(folder("files"))
    with pytest.raises(AnalysisException, match="already exists"):
        compact(spark, folder("files"), folder("files"), 1)


def test_metrics_are_collected_during_write(spark, folder):
    def write_output(df):
        df.write.parquet(folder("rows"))

    # The UUIDs are nondeterministic, so a second pass would not match the written values.
    token = F.expr("java_method('java.util.UUID', 'randomUUID')").alias("token")
    metrics = F.count("*").alias("rows"), F.max("token").alias("last")
    observed_df = observe_output(spark.range(10).select(token), write_output, *metrics)
    assert collect_rows(observed_df) == collect_rows(
        spark.read.parquet(folder("rows")).agg(*metrics)
    )
