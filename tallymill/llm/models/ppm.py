"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion.

A byte is encoded in the longest context in which it was observed. Each longer known context first
emits an escape, weighted by the number of distinct bytes observed in it, and those bytes are then
excluded from the shorter contexts. After the empty context, the model falls back to a uniform
distribution over the remaining bytes. The model is static: encoding does not update the counts.

An n-gram (`gram`) is a byte and its context, packed into an integer with the last byte lowest.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join, cross_join_values
from tallymill.plans.reuse import saved

_ALPHABET = 256
_SUFFIX_KEYS = ["lang", "order", "end"]
_CONTEXT_KEYS = ["lang", "order", "context"]


class _Level(NamedTuple):
    """Statistics for the contexts of one order and the n-grams that extend them by one byte."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    different: np.ndarray
    # Total count, in the next shorter context, of the bytes observed in each context.
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language, built from its n-grams and their counts at each order.

    Branches may have any depth, but all suffixes of every n-gram must also be present.
    """

    def __init__(self, counted: Sequence[tuple[np.ndarray, np.ndarray]]):
        self.size = sum(len(ngrams) for ngrams, _ in counted)
        self._levels = []
        for order, (ngrams, counts) in enumerate(counted):
            if not len(ngrams):
                break
            ngrams, counts = np.sort(ngrams), counts[np.argsort(ngrams)]
            contexts, starts, distinct_counts = np.unique(
                ngrams >> 8, return_index=True, return_counts=True
            )
            suffix_counts = np.ones_like(counts)
            if order:
                lower_level = self._levels[-1]
                suffix_counts = lower_level.counts[
                    np.searchsorted(lower_level.grams, last_bytes(ngrams, order))
                ]
            totals = np.add.reduceat(counts, starts)
            excluded = np.add.reduceat(suffix_counts, starts)
            self._levels.append(
                _Level(ngrams, counts, contexts, totals, distinct_counts, excluded)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for order, level in reversed(list(enumerate(self._levels))):
            active = np.flatnonzero(is_pending)
            context_idx, context_found = _search_sorted(
                level.contexts, last_bytes(ngrams[active] >> 8, order)
            )
            active = active[context_found]
            context_idx = context_idx[context_found]
            ngram_idx, ngram_found = _search_sorted(
                level.grams, last_bytes(ngrams[active], order + 1)
            )
            escape_count = level.different[context_idx]
            weights = np.where(ngram_found, level.counts[ngram_idx], escape_count)
            probs[active] *= weights / (
                level.totals[context_idx] - excluded[active] + escape_count
            )
            excluded[active] = level.excluded[context_idx]
            is_pending[active[ngram_found]] = False
        probs[is_pending] /= _ALPHABET - excluded[is_pending]
        return -np.log2(probs)


def code_lengths_by_join(
    ngrams: DataFrame, nodes: DataFrame, languages: Sequence[str], order: int
) -> DataFrame:
    """Compute `ContextTree.code_lengths` by joining with `nodes` (`lang`, `order`, `gram`, `n`).

    `ngrams` must be distinct. Each gets a `bits` array, ordered alphabetically by language.
    """
    ngram_counts = nodes.withColumnRenamed("gram", "end")
    suffixes = ngrams.select(
        "gram", F.posexplode(ngram_suffixes(order)).alias("order", "end")
    )
    lookups = cross_join_values(
        suffixes.withColumn("context", F.shiftright("end", 8)), "lang", languages
    )
    matched = join(
        lookups,
        saved(_aggregate_contexts(ngram_counts), "contexts"),
        _CONTEXT_KEYS,
        right_is_unique=True,
    )
    levels = join(matched, ngram_counts, _SUFFIX_KEYS, "left", right_is_unique=True)

    level = F.struct("order", "n", "total", "different", "excluded")
    levels_desc = F.sort_array(F.collect_list(level), asc=False).alias("levels")
    backoff_paths = levels.groupBy("gram", "lang").agg(levels_desc)
    code_lengths = backoff_paths.select(
        "gram", F.struct("lang", _bits("levels").alias("bits")).alias("code")
    )
    return code_lengths.groupBy("gram").agg(
        F.sort_array(F.collect_list("code"))["bits"].alias("bits")
    )


def ngram_suffixes(order: int) -> Column:
    """Return the suffixes of the `gram` column, from 1 to `order + 1` bytes long."""
    return F.array(
        *(F.col("gram") % (256 << 8 * length) for length in range(order + 1))
    )


def last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    """Truncate each n-gram to its last `num_bytes` bytes."""
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _aggregate_contexts(ngram_counts: DataFrame) -> DataFrame:
    """Compute the per-context statistics of `_Level` as a DataFrame."""
    order = F.col("order")
    context = F.shiftright("end", 8).alias("context")
    suffix = F.expr("`end` % shiftleft(1L, 8 * `order`)").alias("end")
    suffixes = ngram_counts.select(
        "lang", "n", context, (order - 1).alias("order"), suffix
    )
    suffix_counts = ngram_counts.withColumnRenamed("n", "below")
    joined = join(suffixes, suffix_counts, _SUFFIX_KEYS, "left", right_is_unique=True)
    return joined.groupBy("lang", (order + 1).alias("order"), "context").agg(
        F.sum("n").alias("total"),
        F.count("*").alias("different"),
        F.sum(F.coalesce("below", F.lit(1))).alias("excluded"),
    )


def _bits(levels_col: str) -> Column:
    """Compute a byte's code length from its matched contexts, ordered longest first."""

    def make_state(prob: Column, excluded: Column, is_encoded: Column) -> Column:
        return F.struct(
            prob.alias("chance"), excluded.alias("excluded"), is_encoded.alias("coded")
        )

    def merge(acc: Column, level: Column) -> Column:
        escape_count = level["different"]
        level_prob = F.coalesce(level["n"], escape_count) / (
            level["total"] - acc["excluded"] + escape_count
        )
        next_state = make_state(
            acc["chance"] * level_prob, level["excluded"], level["n"].isNotNull()
        )
        return F.when(acc["coded"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        remaining_symbols = F.when(acc["coded"], 1).otherwise(
            _ALPHABET - acc["excluded"]
        )
        return -F.log2(acc["chance"] / remaining_symbols)

    return F.aggregate(
        levels_col,
        make_state(F.lit(1.0), F.lit(0).cast("long"), F.lit(False)),
        merge,
        finish,
    )


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets
