"""Synthetic text and table helpers for the corpus operator tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.corpus import SCHEMAS
from tallymill.sources.datasets import dataset_path

# Column names that the operators themselves use, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key fields bucket digit size kept keep_id fingerprint component first document lines "
    "spans found score quality counts trip hash origin _pieces odd.name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate pseudo-random text. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or nt".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.string()).cast(pa.binary())


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()
