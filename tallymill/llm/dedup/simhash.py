"""Near-duplicate detection using connected components of similar SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.dedup.hamming_trie import BITS, find_spanning_edges
from tallymill.llm.tasks import map_text_batches
from tallymill.operators.components import connected_components
from tallymill.operators.joins import join, with_group_aggregates
from tallymill.plans.reuse import saved

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text` as a bigint.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. Words are split
    on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words
    forms a single shingle; a null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and is null only if all of its ids are null. Duplicate
    input rows are preserved in the result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = saved(fingerprints, "fingerprints")
    groups = saved(
        _cluster_fingerprints(fingerprints, F.col("doc_id"), max_distance),
        "fingerprint-groups",
    )
    components = with_group_aggregates(
        groups, ["component"], F.min("first").alias("component_id")
    )
    grouped = join(
        fingerprints, components, ["fingerprint"], "left", right_is_unique=True
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Null ids sort last, and exactly one row is kept on ties. Texts are shuffled once.
    """
    # The hash is only a tiebreaker for different texts with the same id.
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")
    )
    hashed = docs.select(
        key.alias("key"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    groups = _cluster_fingerprints(hashed, F.col("key"), max_distance)
    keys_to_keep = groups.groupBy("component").agg(F.min("first").alias("key"))

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key.hash"))
    key = key.cast(keys_to_keep.schema["key"].dataType)
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    # Spark drops duplicates before this shuffle. Matching key types let the join avoid another one.
    deduplicated = keyed_docs.withColumn("copy_no", row_number).filter("copy_no = 1")
    return deduplicated.join(keys_to_keep, "key", "semi").select("row.*")


def _cluster_fingerprints(
    fingerprints: DataFrame, doc_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `component` and smallest `doc_key` (`first`)."""
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    distinct = saved(distinct, "distinct-fingerprints")
    labels = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    groups = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return groups.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        votes = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            batch = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            votes += (
                np.unpackbits(batch, bitorder="little")
                .reshape(-1, BITS)
                .sum(0, np.uint16)
            )
        fingerprint_bits[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))
