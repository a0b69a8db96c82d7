"""Split input into valid rows and invalid rows that are quarantined for repair."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.folders import Folder

ACCEPTED_FOLDER = "outcome=accepted"
REJECTED_FOLDER = "outcome=rejected"


@dataclass(frozen=True)
class Screened:
    """A validation result that splits `rows` into accepted and rejected by the `fits` predicate."""

    rows: DataFrame
    fits: Column
    accepted_columns: Sequence[str]
    rejected_columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The rows that pass validation."""
        return self.rows.filter(self.fits).select(*self.accepted_columns)

    @property
    def rejected(self) -> DataFrame:
        """The rows for which the predicate is false or null."""
        return self.rows.filter(~self.fits.eqNullSafe(True)).select(
            *self.rejected_columns
        )

    def save(self, path: str, partition_by: Sequence[str] = ()) -> "Screened":
        """Write all rows as Parquet to a new directory and return a result backed by those files.

        `ACCEPTED_FOLDER` and `REJECTED_FOLDER` are written in a single pass, so the input is
        parsed once and no row can be lost between the two.
        """
        spark = self.rows.sparkSession
        is_valid = self.fits.eqNullSafe(True)
        columns = {
            name: F.when(is_valid, F.col(name)) for name in self.accepted_columns
        }
        for name in self.rejected_columns:
            columns[name] = (
                F.col(name) if name in columns else F.when(~is_valid, F.col(name))
            )
        columns["outcome"] = F.when(is_valid, "accepted").otherwise("rejected")
        output_df = self.rows.select(
            *(column.alias(name) for name, column in columns.items())
        )
        if partition_by:
            # Rebalance to avoid writing one file per task in every partition.
            output_df = output_df.hint("rebalance", *partition_by)
        output_df.write.partitionBy("outcome", *partition_by).parquet(path)
        for outcome_dir in (ACCEPTED_FOLDER, REJECTED_FOLDER):
            Folder(spark, f"{path}/{outcome_dir}").create()
        stored_df = spark.read.schema(output_df.schema).parquet(path)
        return replace(self, rows=stored_df, fits=F.col("outcome") == "accepted")
