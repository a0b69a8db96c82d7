from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tallymill.plans import reuse
from tallymill.plans.sizing import estimated_bytes, fits_broadcast
from tallymill.plans.skew import NUM_SALTS, find_hot_keys
from tests.helpers import row_multiset, physical_plan, collect_rows


def make_session_without_shared_dir(master):
    spark = Mock()
    spark.conf.get.return_value = None
    checkpoint_dirs = [None]
    spark.sparkContext.getCheckpointDir.side_effect = lambda: checkpoint_dirs[-1]
    spark.sparkContext.setCheckpointDir.side_effect = checkpoint_dirs.append
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        reuse.shared_folder(make_session_without_shared_dir(master))


def test_local_mode_creates_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_session_without_shared_dir("local[2]")
    checkpoint_dir = reuse.shared_folder(spark)
    assert Path(checkpoint_dir).parent == tmp_path
    assert reuse.shared_folder(spark) == checkpoint_dir
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {Path(reuse.scratch_path(spark, "test")) for _ in range(2)}
    assert len(paths) == 2
    assert {str(path.parent) for path in paths} == {
        spark.conf.get("spark.checkpoint.dir")
    }


@pytest.mark.parametrize(
    "cut", [reuse.checkpointed, lambda df: reuse.saved(df, "test")]
)
def test_truncating_lineage_prevents_recomputation(spark, cut):
    tokens_df = cut(
        spark.range(5).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert row_multiset(tokens_df.select("token")) == row_multiset(
        tokens_df.select("token")
    )


def test_saved_table_has_accurate_size_estimate(spark):
    df = spark.range(3000)
    joined_df = df.join(df, "id")
    assert not fits_broadcast(joined_df)
    assert estimated_bytes(reuse.saved(joined_df, "test")) < 100_000


def test_cached_unpersists_on_exception(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), reuse.cached(df, StorageLevel.DISK_ONLY):
        assert df.storageLevel == StorageLevel.DISK_ONLY
        raise ZeroDivisionError
    assert df.storageLevel == StorageLevel.NONE


def test_cached_does_not_unpersist_already_cached_input(spark):
    with reuse.cached(spark.range(11)) as df:
        with reuse.cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE


def test_small_cached_result_is_written_as_single_file(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "200")
    with reuse.cached(spark.range(1000).selectExpr("id % 500").distinct()) as df:
        df.write.parquet(str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*.parquet"))) == 1


def test_column_evaluated_once_is_not_inlined_into_filters(spark):
    digests_df = reuse.with_columns_evaluated_once(
        spark.range(9), digest=F.md5(F.col("id").cast("string"))
    )
    assert physical_plan(digests_df.filter("digest > '8'")).count("md5(") == 1


def test_hot_key_salt_counts_scale_with_frequency(spark):
    key = F.expr("CASE WHEN id % 10 < 4 THEN 1 WHEN id % 10 < 6 THEN NULL ELSE id END")
    hot_keys_df = find_hot_keys(
        spark.range(2_500_000).select(key.alias("key")), ["key"]
    )
    salt_counts = dict(collect_rows(hot_keys_df.select("key", NUM_SALTS)))
    assert salt_counts.keys() == {1, None}
    assert salt_counts[1] > salt_counts[None] > 1


def test_uniform_or_small_tables_have_no_hot_keys(spark):
    assert (
        find_hot_keys(spark.range(8_000_000).selectExpr("id % 40 AS key"), ["key"])
        is None
    )
    assert find_hot_keys(spark.range(100).selectExpr("0 AS key"), ["key"]) is None


def test_find_hot_keys_supports_struct_key_with_non_nullable_fields(spark, as_if_large):
    hot_keys_df = find_hot_keys(
        spark.range(99).selectExpr("struct(greatest(id, 50) AS n) AS key"), ["key"]
    )
    assert collect_rows(hot_keys_df.select("key.n")) == [(50,)]


def test_load_or_compute_reuses_completed_output_and_recomputes_after_failure(
    spark, folder
):
    failing_df = spark.range(3).select(
        F.when(F.col("id") < 2, 0).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        reuse.load_or_compute(spark, folder("step"), lambda: failing_df.toDF("id"))

    compute = Mock(return_value=spark.range(3))
    for _ in range(2):
        assert row_multiset(
            reuse.load_or_compute(spark, folder("step"), compute)
        ) == row_multiset([(0,), (1,), (2,)])
    compute.assert_called_once()
