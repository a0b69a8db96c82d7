"""Five-stage pipeline that turns raw documents into the token IDs of a clean corpus.

Each stage takes the session, the previous stage's output and the corpus directory. The first four
stages only filter rows and leave all columns unchanged. Null text is treated as empty, and empty
input produces empty output; see the operators' docstrings for details.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.cli import main
from tallymill.llm.corpus import load
from tallymill.llm.dedup.decontamination import drop_contaminated
from tallymill.llm.dedup.exact import drop_duplicates
from tallymill.llm.dedup.simhash import drop_near_duplicates
from tallymill.llm.models.quality import drop_low_quality
from tallymill.llm.queries import BYTE_TOKENIZER, quality_model
from tallymill.llm.tokens.bpe import BytePairTokenizer
from tallymill.llm.tokens.vocabulary import tokenizer_path
from tallymill.plans.reuse import load_or_compute, scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by the model trained on the labelled documents."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest ID."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the benchmark in `sf_dir`."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and a `lossless` round-trip flag."""
    round_trip = BytePairTokenizer(spark, tokenizer_path(BYTE_TOKENIZER)).round_trip(
        "text"
    )
    return docs.select("doc_id", "text", round_trip.alias("trip")).select(
        "doc_id",
        "trip.token_ids",
        F.array_size("trip.token_ids").cast("long").alias("n_tokens"),
        (F.col("trip.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    Results are stored in `work_dir`, which defaults to a new path in the shared scratch directory.
    Rerun with the same `work_dir` and input to resume after the last completed stage.
    """
    work_dir = work_dir or scratch_path(spark, "corpus-pipeline")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    main(commands={"run": run})
