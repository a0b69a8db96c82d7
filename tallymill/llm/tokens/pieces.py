"""Split texts into pieces and deduplicate before encoding to avoid Python overhead on repeats."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import to_flat_bytes, concat_lists, to_binary
from tallymill.llm.tokens.vocabulary import PIECE_STARTS

TOKEN_IDS = pa.list_(pa.int32())
CACHE_BYTES = 16 << 20
# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

Encoder = Callable[[pa.Array], pa.ListArray]


class CachedEncoder:
    """An encoder that caches its results and evicts the least frequently used entries when full."""

    def __init__(self, encode: Encoder, cache_bytes: int = CACHE_BYTES):
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS)
        self._uses = np.zeros(0)

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        dict_encoded = pieces.dictionary_encode()
        cache_rows = self._rows_of(dict_encoded.dictionary)
        self._uses[cache_rows] += 1
        ids = self._ids.take(cache_rows).take(dict_encoded.indices)
        while self._known.nbytes + self._ids.nbytes > self._cache_bytes and len(
            self._known
        ):
            retained_rows = np.sort(np.argsort(-self._uses)[: len(self._uses) * 3 // 4])
            self._known, self._ids = self._known.take(retained_rows), self._ids.take(
                retained_rows
            )
            self._uses = self._uses[retained_rows] * 0.9
        return ids

    def _rows_of(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and inserting any cache misses."""
        positions = (
            pc.index_in(self._known, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(unique_pieces), -1)
        cache_rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = unique_pieces.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._known = pa.concat_arrays([self._known, misses])
        self._uses = np.append(self._uses, np.zeros(len(misses)))
        return cache_rows


def encode_by_pieces(texts: pa.Array, encode: Encoder) -> pa.ListArray:
    """Split `texts` into pieces, encode them, and concatenate the token ids for each text.

    Texts are split before ASCII whitespace that follows non-whitespace, and before punctuation
    that follows an ASCII letter. No word or special token spans such a boundary or depends on
    the text beyond it.
    """
    data, offsets = to_flat_bytes(texts)
    splits = np.flatnonzero(_byte_membership_mask(data[1:], PIECE_STARTS.encode())) + 1
    after_word = (data[splits] <= ord(" ")) & (data[splits - 1] > ord(" "))
    for lookback in (2, 3):
        after_word &= ~_byte_membership_mask(
            data.take(splits - lookback, mode="clip"), _WHITESPACE_LEAD_BYTES
        )
    splits = splits[
        after_word
        | _byte_membership_mask(data[splits - 1], string.ascii_letters.encode())
    ]
    insert_positions = np.searchsorted(splits, offsets)
    pieces = to_binary(data, np.insert(splits, insert_positions, offsets))
    return concat_lists(encode(pieces), insert_positions + np.arange(len(offsets)))


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
