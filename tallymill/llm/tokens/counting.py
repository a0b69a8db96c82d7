"""Token counting without materializing token ids.

Each text is split into fixed-length chunks, ignoring word boundaries. Each chunk has a *state map*
from the counting transducer's possible entry states to the exit state and number of tokens emitted.
Chunks from all texts are processed in parallel, and a parallel prefix scan composes their maps, so
one very long text is processed as fast as many short ones.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tallymill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_binary,
)
from tallymill.llm.tasks import map_text_batches, cache_per_worker
from tallymill.llm.tokens.splitting import BREAK
from tallymill.llm.tokens.transducer import SPECIAL, START, CountingTransducer
from tallymill.llm.tokens.vocabulary import parse_vocabulary, read_definition

CHUNK_CHARACTERS = 128
# Per-worker transition cache limit. Above it, the cache is cleared and transitions are recompiled.
MAX_TRANSITIONS = 900_000
_LOOKBACK = 16
_LONG_RUN = 256
_STATE_BITS = 32


def token_count(spark: SparkSession, text: Column | str, path: str) -> Column:
    """Count tokens in each full text using the tokenizer file at `path`, adding no special tokens.

    A special token already in the text counts as one. Null and empty texts have zero tokens. Rows
    are processed independently, without a shuffle.
    """
    get_counter = cache_per_worker(spark, partial(TokenCounter, read_definition(path)))
    return map_text_batches(lambda texts: get_counter().count(texts), text, "bigint")


class _StateMaps(NamedTuple):
    """Entries mapping a (chunk, state) pair, packed into one integer, to the next chunk's pair."""

    sources: np.ndarray
    targets: np.ndarray
    counts: np.ndarray


class TokenCounter:
    """Counts tokens in Arrow arrays for `token_count`."""

    def __init__(
        self,
        definition: str,
        chunk_characters: int = CHUNK_CHARACTERS,
        max_transitions: int = MAX_TRANSITIONS,
    ):
        vocabulary = parse_vocabulary(definition)
        self._splitter = vocabulary.splitter
        self._transducer = CountingTransducer(vocabulary)
        self._width = chunk_characters
        self._max_transitions = max_transitions

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in a binary array."""
        if len(self._transducer) > self._max_transitions:
            self._transducer.forget()
        chunks, offsets = self._chunks(texts)
        text_ends = offsets[1:][offsets_to_row_indices(offsets)]
        maps = self._state_maps(chunks, text_ends)
        start_entries = np.searchsorted(
            maps.sources, offsets[:-1] << _STATE_BITS | START
        )
        return pa.array(_scan_token_counts(maps)[start_entries])

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of code points and each text's row offset, padding texts with `BREAK`."""
        padded = []
        for text in texts.to_pylist():
            marked = SPECIAL.join(
                self._splitter.segments(text.decode(errors="replace"))[::2]
            )
            padded.append(marked + BREAK * (self._width - len(marked) % self._width))
        code_points = np.array(["".join(padded)]).view(np.int32)[
            : sum(map(len, padded))
        ]
        offsets = lengths_to_offsets([len(text) // self._width for text in padded])
        return code_points.reshape(-1, self._width), offsets

    def _state_maps(self, chunks: np.ndarray, text_ends: np.ndarray) -> _StateMaps:
        """Build a state map for each chunk that covers every exit state of the previous chunk.

        The transducer's state quickly becomes independent of its initial state, so the end of the
        previous chunk almost always determines the entry state. Long repeated patterns are the
        exception, but their chunks also repeat, so a missed state is evaluated on all identical
        chunks at once.
        """
        chunk_ids = np.arange(len(chunks))
        states, _ = self._transducer.run(
            np.full_like(chunk_ids, START), chunks[chunk_ids - 1, -_LOOKBACK:]
        )
        entries = np.empty((3, 0), np.int64)
        pending = chunk_ids << _STATE_BITS | states
        for iteration in count(1):
            chunk_ids, states = np.divmod(pending, 1 << _STATE_BITS)
            exit_states, counts = self._transducer.run(states, chunks[chunk_ids])
            targets = np.where(
                chunk_ids + 1 < text_ends[chunk_ids],
                (chunk_ids + 1) << _STATE_BITS | exit_states,
                -1,
            )
            entries = np.hstack([entries, [pending, targets, counts]])
            pending = np.setdiff1d(targets[targets >= 0], entries[0])
            if not pending.size:
                return _StateMaps(*entries[:, np.argsort(entries[0])])
            if iteration * self._width >= _LONG_RUN:
                pending = np.setdiff1d(
                    _expand_to_identical_chunks(pending, chunks), entries[0]
                )


def _expand_to_identical_chunks(sources: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Expand each packed (chunk, state) pair to all chunks with identical content."""
    chunk_bytes = to_binary(
        chunks.ravel(), np.arange(len(chunks) + 1) * chunks[0].nbytes
    )
    content_ids = chunk_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    chunk_ids, states = np.divmod(sources, 1 << _STATE_BITS)
    source_content_ids, states = np.unique([content_ids[chunk_ids], states], axis=1)
    offsets = lengths_to_offsets(np.bincount(content_ids))
    group_sizes = np.diff(offsets)[source_content_ids]
    matching_ids = np.argsort(content_ids)[
        concat_ranges(offsets[source_content_ids], group_sizes)
    ]
    return matching_ids << _STATE_BITS | np.repeat(states, group_sizes)


def _scan_token_counts(maps: _StateMaps) -> np.ndarray:
    """Return the token count from each entry to the end of its text.

    Uses a Hillis-Steele scan. Each step composes every map with its successor, so the maps span
    1, 2, 4, ... chunks.
    """
    counts = maps.counts.copy()
    successors = np.where(
        maps.targets < 0, -1, np.searchsorted(maps.sources, maps.targets)
    )
    while (active := np.flatnonzero(successors >= 0)).size:
        next_entries = successors[active]
        counts[active] += counts[next_entries]
        successors[active] = successors[next_entries]
    return counts
