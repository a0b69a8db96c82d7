import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.datasets import SCHEMAS, dataset_path


def collect_rows(source) -> list[tuple]:
    """Collect rows from a DataFrame, Arrow table or iterable, with lists and structs as tuples."""
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        source = zip(*(column.to_pylist() for column in source.columns))
    return [_to_hashable(row) for row in source]


def row_multiset(source) -> Counter:
    """Count each row's occurrences, for comparisons that ignore order but not duplicates."""
    return Counter(collect_rows(source))


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_per_task(df: DataFrame) -> list[int]:
    """Count output rows per final-stage task, hashing all columns to prevent column pruning."""
    tagged_df = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    return [
        row[1]
        for row in tagged_df.groupBy("task")
        .agg(F.count("*"), F.max("content"))
        .collect()
    ]


def utc_timestamp(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def skewed_pairs(count: int, seed: int) -> list[tuple]:
    """Generate (key, amount) pairs with nulls and duplicates; over a third have the key "hot"."""
    rng = random.Random(seed)
    keys = ["hot"] * 17 + [None] * 4 + ["", *(f"k{seed + n}" for n in range(18))]
    return [
        (rng.choice(keys), rng.choice([None, 1, 1, 1, *range(-4, 5)]))
        for _ in range(count)
    ]


def reference_components(edges) -> list[list]:
    """Return the sorted nodes of each connected component, using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components = []
    for node in list(adjacency):
        if node not in adjacency:
            continue
        members, frontier = set(), {node}
        while frontier:
            members |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - members
        components.append(sorted(members))
    return sorted(components)


def write_text(path: str, *lines: str) -> str:
    """Write a text file and return its parent directory."""
    file = Path(path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(file.parent)


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after that batch wrote its output."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value
