"""Benchmark contamination detection using suffix arrays of the training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. The documents are never shuffled. The benchmark is not
broadcast, so it can be arbitrarily large: tasks stream it in blocks from a copy in the shared
directory.

Words are runs of digits, ASCII letters and non-ASCII characters. Only A-Z is case-folded.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallymill.llm.arrays import (
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from tallymill.llm.dedup.suffix_array import SuffixArray
from tallymill.llm.tasks import map_text_batches, cache_per_worker, to_utf8_bytes
from tallymill.plans.reuse import saved

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
_ITEMS_PER_BLOCK = 2048
_MAX_CACHE_BYTES = 32 << 20


def compute_overlap(
    text: Column | str,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Return a struct of the text's `n_words` and its `matches` in `benchmark` (`item_id`, `text`).

    A match is a span of at least `window_words` words shared with an item, or an entire shorter
    item. Each match has its maximal `length`, its `start` in the text, the `item_id` and the
    `item_start`. Lengths and zero-based positions are in words, and matches are sorted by `start`.
    Null text has no words, and an item with no words never matches. Items are deduplicated.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items_df = saved(
        benchmark.select("item_id", to_utf8_bytes("text").alias("text")).distinct(),
        "benchmark",
    )
    id_type = items_df.schema["item_id"].dataType
    match_schema = (
        f"start: int, length: int, item_id: {id_type.simpleString()}, item_start: int"
    )
    blocks = cache_per_worker(
        items_df.sparkSession, partial(_BenchmarkReader, items_df.inputFiles())
    )
    search_fn = partial(_search_shard, blocks, window_words, to_arrow_type(id_type))
    return map_text_batches(
        search_fn,
        text,
        f"n_words bigint, matches array<struct<{match_schema}>>",
        shard_bytes,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return each row's `doc_id`, `compute_overlap` fields, `n_hit` and matched `item_ids`.

    `n_hit` is the number of words covered by matches. Duplicate rows are preserved, and a null
    item ID is treated like any other ID.
    """
    overlap_df = docs.select(
        "doc_id", compute_overlap("text", benchmark, **options).alias("found")
    )
    return overlap_df.select(
        "doc_id",
        "found.*",
        _count_covered_words(F.col("found.matches")).alias("n_hit"),
        F.array_distinct("found.matches.item_id").alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows for which `compute_overlap` finds no match, with all columns unchanged."""
    return docs.where(
        F.array_size(compute_overlap("text", benchmark, **options)["matches"]) == 0
    )


def find_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each matched item's longest match across all shards, with its location.

    Takes the output of `find_contamination`. Ties are broken by the smallest `doc_id`.
    """
    matches_df = contamination_df.select("doc_id", F.inline("matches"))
    sort_key = F.struct(
        (-F.col("length")).alias("rank"), "doc_id", "start", "item_start", "length"
    )
    longest_df = matches_df.groupBy("item_id").agg(F.min(sort_key).alias("best"))
    return longest_df.select("item_id", "best.*").drop("rank")


def _count_covered_words(matches: Column) -> Column:
    def make_state(count: Column, end: Column) -> Column:
        return F.struct(count.alias("count"), end.alias("end"))

    def merge_match(acc: Column, match: Column) -> Column:
        start = F.greatest(acc["end"], match["start"])
        end = F.greatest(acc["end"], match["start"] + match["length"])
        return make_state(acc["count"] + end - start, end)

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_match)[
        "count"
    ].cast("bigint")


class _BenchmarkBlock(NamedTuple):
    """A batch of tokenized benchmark items: IDs, flattened words and per-item word offsets."""

    item_ids: pa.Array
    words: pa.Array
    offsets: np.ndarray


class _BenchmarkReader:
    """Streams benchmark blocks from Parquet, caching them if the whole benchmark is small."""

    def __init__(self, files: Sequence[str]):
        self._files, self._remembered = files, None

    def __iter__(self) -> Iterator[_BenchmarkBlock]:
        return self._read() if self._remembered is None else iter(self._remembered)

    def _read(self) -> Iterator[_BenchmarkBlock]:
        blocks, total_bytes = [], 0
        for filesystem, path in map(FileSystem.from_uri, self._files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                for batch in file.iter_batches(_ITEMS_PER_BLOCK, use_threads=False):
                    yield (
                        block := _BenchmarkBlock(
                            batch["item_id"], *_tokenize(batch["text"])
                        )
                    )
                    total_bytes += batch.nbytes
                    blocks = (
                        [*blocks, block] if total_bytes <= _MAX_CACHE_BYTES else None
                    )
        self._remembered = blocks


def _search_shard(
    blocks: Callable[[], _BenchmarkReader],
    window: int,
    id_type: pa.DataType,
    texts: pa.Array,
) -> pa.StructArray:
    words, offsets = _tokenize(texts)
    encoded = words.dictionary_encode()
    # Give each document a unique terminator so that matches cannot cross document boundaries.
    terminators = len(encoded.dictionary) + np.arange(len(texts))
    symbols, doc_starts = _append_terminators(encoded.indices, offsets, terminators)
    suffix_array = SuffixArray(symbols)

    match_chunks = [np.empty((0, 3), np.int64)]
    id_chunks = [pa.array([], id_type)]
    for item_ids, item_words, item_offsets in blocks():
        item_codes = pc.index_in(item_words, value_set=encoded.dictionary).fill_null(-1)
        query, item_starts = _append_terminators(item_codes, item_offsets, -1)
        item_lengths = np.diff(item_offsets)
        min_lengths = np.clip(item_lengths, 1, window)
        suffix_counts = item_lengths - min_lengths + 1
        starts = concat_ranges(item_starts, suffix_counts)
        matches = suffix_array.maximal_matches(
            query, starts, np.repeat(min_lengths, suffix_counts)
        )
        item_idx = np.searchsorted(item_starts, matches[:, 0], "right") - 1
        matches[:, 0] -= item_starts[item_idx]
        match_chunks.append(matches)
        id_chunks.append(item_ids.take(item_idx))

    item_start, position, length = np.concatenate(match_chunks).T
    doc_idx = np.searchsorted(doc_starts, position, "right") - 1
    fields = {
        "start": (position - doc_starts[doc_idx]).astype(np.int32),
        "length": length.astype(np.int32),
        "item_id": pa.concat_arrays(id_chunks),
        "item_start": item_start.astype(np.int32),
    }
    sorted_matches = (
        pa.record_batch(fields)
        .to_struct_array()
        .take(np.argsort(position, kind="stable"))
    )
    matches = to_lists(
        sorted_matches, lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    )
    return pa.record_batch(
        {"n_words": np.diff(offsets), "matches": matches}
    ).to_struct_array()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    data, offsets = to_flat_bytes(texts)
    byte_table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
    ).lower()
    normalized = np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
    in_word = normalized != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary(normalized[in_word], lengths_to_offsets(ends - starts + 1))
    return words, np.searchsorted(starts, offsets)


def _append_terminators(
    codes: pa.Array, offsets: np.ndarray, terminators: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes with a terminator after each text, and each text's new start offset."""
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    return np.insert(codes.to_numpy(), offsets[1:], terminators), starts
