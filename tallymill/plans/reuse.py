"""Caching, checkpointing and materialization of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.session import changed_setting
from tallymill.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set outside local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallymill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, keeping partitions and truncating lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def saved(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back, truncating lineage.

    Unlike a checkpoint, this loses the partitioning but gives column pruning and accurate size
    statistics. Iterative jobs need those: a checkpoint keeps Spark's size estimate, which every
    join multiplies.
    """
    path = scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the committed result under `path`, first saving the output of `compute` if none exists.

    Each attempt writes to a new folder, then adds a commit marker, so partial output is never read.
    """
    markers = Folder(spark, f"{path}/finished")
    if not markers.names():
        attempt = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{path}/{attempt}")
        markers.add_marker(attempt)
    return spark.read.parquet(f"{path}/{markers.names()[0]}")


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost blocks are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Without coalescing, even a tiny result keeps every shuffle partition and writes as many files.
    with changed_setting(
        rows.sparkSession, _COALESCE_CACHED_PARTITIONS_SETTING, "true"
    ):
        rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once, even if later both filtered on and selected.

    Predicate pushdown would inline a plain column's expression into each filter. It cannot do so
    across a generator, so the columns come from one that yields exactly one row.
    """
    struct_column = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(struct_column)))
