"""Language identification that picks the PPM model giving a text the shortest code length."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import to_flat_bytes, offsets_to_row_indices
from tallymill.llm.models.ppm import ContextTree, ngram_suffixes, code_lengths_by_join
from tallymill.llm.tasks import (
    SLICE_BYTES,
    map_text_batches,
    cache_per_worker,
    to_utf8_bytes,
)
from tallymill.operators.joins import join
from tallymill.plans.reuse import saved

UNDETERMINED = "und"
ORDER = 3
MAX_NODES = 2_000_000

_PREDICTION_SCHEMA = "lang string, score double, bits double"
_MAX_ORDER = 6
# This byte never occurs in valid UTF-8, so it can pad the context at the start of a text.
_START_PADDING_BYTE = 0xFF


class LanguageModel(NamedTuple):
    """Sorted languages and their context tree `nodes` (columns `lang`, `order`, `gram`, `n`).

    `trees` loads the context trees inside a task, and is None if they are too large to broadcast.
    """

    languages: list[str]
    order: int
    nodes: DataFrame
    trees: Callable[[], list[ContextTree]] | None


def fit_languages(
    docs: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Fit a PPM model per non-null `lang` on the full `text`, with contexts of up to `order` bytes.

    N-grams are not pruned and rows are not deduplicated. The trees are broadcast if they have at
    most `max_nodes` n-grams in total; otherwise texts are scored by joining with the nodes table.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        partial(_count, order=order), "lang string, gram long, n long"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = ngram_counts.select(
        "lang", "n", F.posexplode(ngram_suffixes(order)).alias("order", "gram")
    )
    suffix_counts = suffixes.groupBy("lang", "order", "gram").agg(F.sum("n").alias("n"))
    nodes = saved(suffix_counts, "language-grams")
    node_counts = dict(nodes.groupBy("lang").count().collect())
    languages = sorted(node_counts)
    if sum(node_counts.values()) > max_nodes:
        return LanguageModel(languages, order, nodes, None)

    local_nodes = nodes.toArrow()
    trees = [
        _build_context_tree(
            local_nodes.filter(pc.equal(local_nodes["lang"], lang)), order
        )
        for lang in languages
    ]
    return LanguageModel(
        languages, order, nodes, cache_per_worker(docs.sparkSession, lambda: trees)
    )


def with_language(docs: DataFrame, model: LanguageModel, output_col: str) -> DataFrame:
    """Set `output_col` to the `identify_language` prediction for `text`, for any model size."""
    if model.trees is not None:
        return docs.withColumn(output_col, identify_language("text", model))

    row_id = F.monotonically_increasing_id().alias("row")
    indexed = saved(
        docs.select(row_id, F.struct("*").alias("fields")), "language-texts"
    )
    text = to_utf8_bytes("fields.text").alias("text")
    scored = indexed.join(
        _text_code_lengths_by_join(indexed.select("row", text), model), "row", "left"
    )
    prediction = _best_language_column(text, F.col("bits"), model.languages)
    columns = {name: F.col("fields")[name] for name in docs.columns} | {
        output_col: prediction
    }
    return scored.select(*(column.alias(name) for name, column in columns.items()))


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the full text's `lang`, `score` (0 to 1) and code length in `bits`.

    The score is the language's posterior probability under a uniform prior, and ties are broken
    alphabetically. A null text, a text without letters, or a model without languages gives
    `UNDETERMINED` with score 0 and null bits. This column expression requires broadcast trees;
    `with_language` supports any model.
    """
    if model.trees is None:
        raise ValueError(
            "the model's trees are too large to broadcast; use with_language"
        )
    identify = partial(
        _identify_batch, languages=model.languages, order=model.order, trees=model.trees
    )
    return map_text_batches(identify, text, _PREDICTION_SCHEMA)


def _text_code_lengths_by_join(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the per-language code lengths (`bits`) for each `row` with non-empty `text`."""
    count_ngrams = partial(_count_ngrams_by_row, order=model.order)
    ngrams = texts.mapInArrow(count_ngrams, "row long, gram long, n long")
    key_counts = saved(ngrams.groupBy("gram").count(), "text-grams")
    code_lengths = code_lengths_by_join(
        key_counts.select("gram"), model.nodes, model.languages, model.order
    )
    scored = join(
        ngrams,
        saved(code_lengths, "code-lengths"),
        ["gram"],
        right_is_unique=True,
        left_weights=key_counts,
    )
    # A single aggregation sums every language in the same order, so rounding cannot break ties.
    sums = (
        F.sum(F.col("n") * F.col("bits")[idx]) for idx in range(len(model.languages))
    )
    return scored.groupBy("row").agg(F.array(*sums).alias("bits"))


def _build_context_tree(nodes: pa.Table, order: int) -> ContextTree:
    orders, ngrams, counts = (nodes[name].to_numpy() for name in ("order", "gram", "n"))
    return ContextTree(
        [(ngrams[orders == k], counts[orders == k]) for k in range(order + 1)]
    )


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield bounded batches of n-grams, one per byte, with every text's offset into the batch."""
    data, offsets = to_flat_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _START_PADDING_BYTE)
    # The 8-byte window ending at each position, read as a big-endian integer, contains its n-gram.
    padded = np.concatenate([np.zeros(8, np.uint8), padded])
    windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=1)
    data_mask = np.insert(
        np.ones(len(data), bool), np.repeat(offsets[:-1], order), False
    )
    batch_offset = 0
    for start in range(0, len(windows), SLICE_BYTES):
        batch_slice = slice(start, start + SLICE_BYTES)
        ngrams = (windows[batch_slice] & ((256 << 8 * order) - 1))[
            data_mask[batch_slice]
        ]
        yield pa.array(ngrams), (offsets - batch_offset).clip(0, len(ngrams))
        batch_offset += len(ngrams)


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for ngrams, _ in _iter_ngram_batches(texts, order):
                unique_ngrams, counts = ngrams.value_counts().flatten()
                languages = pa.repeat(language, len(counts))
                yield pa.record_batch(
                    {"lang": languages, "gram": unique_ngrams, "n": counts}
                )


def _count_ngrams_by_row(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ngrams, offsets in _iter_ngram_batches(batch["text"], order):
            row_ngrams = pa.table(
                {
                    "row": batch["row"].take(offsets_to_row_indices(offsets)),
                    "gram": ngrams,
                }
            )
            groups = row_ngrams.group_by(["row", "gram"], use_threads=False)
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "n"}
            )
            yield from counts.to_batches()


def _identify_batch(
    texts: pa.Array,
    languages: list[str],
    order: int,
    trees: Callable[[], list[ContextTree]],
) -> pa.StructArray:
    bits = np.zeros((max(len(languages), 1), len(texts)))
    for ngrams, offsets in _iter_ngram_batches(texts, order):
        encoded = ngrams.dictionary_encode()
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        for language_bits, tree in zip(bits, trees()):
            code_lengths = tree.code_lengths(unique_ngrams).take(indices)
            language_bits[nonempty_rows] += np.add.reduceat(
                code_lengths, offsets[nonempty_rows]
            )
    return _best_language_array(texts, bits, languages)


def _best_language_column(text: Column, bits: Column, languages: list[str]) -> Column:
    """Build the prediction column from per-language `bits`, which is null for an empty text."""

    def predict_language(texts: pa.Array, bits_lists: pa.Array) -> pa.Array:
        bits_matrix = np.zeros((len(texts), len(languages)))
        valid_mask = bits_lists.is_valid().to_numpy(zero_copy_only=False)
        bits_matrix[valid_mask] = (
            bits_lists.flatten().to_numpy().reshape(-1, len(languages))
        )
        return _best_language_array(texts, bits_matrix.T, languages)

    return F.arrow_udf(predict_language, _PREDICTION_SCHEMA)(text, bits)


def _best_language_array(
    texts: pa.Array, bits: np.ndarray, languages: list[str]
) -> pa.StructArray:
    has_letters = (
        any(map(str.isalpha, text.decode(errors="replace")))
        for text in texts.to_pylist()
    )
    is_identifiable = np.fromiter(has_letters, bool) & bool(languages)
    min_bits = bits.min(axis=0)
    fields = {
        "lang": pa.array([UNDETERMINED, *languages]).take(
            is_identifiable * (bits.argmin(axis=0) + 1)
        ),
        "score": is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
        "bits": pa.array(min_bits, mask=~is_identifiable),
    }
    return pa.record_batch(fields).to_struct_array()
