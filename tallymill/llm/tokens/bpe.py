"""Byte-pair encoding and decoding of text columns using the tokenization automaton."""

import os
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tallymill.llm.arrays import (
    to_flat_bytes,
    list_offsets,
    lengths_to_offsets,
    chunk_rows,
    to_binary,
    to_lists,
)
from tallymill.llm.tasks import map_text_batches, cache_per_worker
from tallymill.llm.tokens.automaton import TokenAutomaton
from tallymill.llm.tokens.pieces import CACHE_BYTES, CachedEncoder, encode_by_pieces
from tallymill.llm.tokens.vocabulary import (
    WORD_END,
    bytes_to_unicode,
    parse_vocabulary,
    read_definition,
)

_IDS = "array<int>"
_TOKENS_PER_DECODE = 1 << 20
_WORDS_PER_CALL = 100


class BytePairTokenizer:
    """Column functions for a BPE tokenizer loaded from a `tokenizers` JSON file.

    Each worker compiles the automaton once. Rows are encoded independently, without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._codec = cache_per_worker(spark, partial(Codec, read_definition(path)))

    def encode(self, text: Column | str) -> Column:
        """Encode each full text to token ids, matching `tokenizers` with no special tokens added.

        Special tokens already in the text map to their own ids. Null and empty texts have no ids.
        """
        return map_text_batches(lambda texts: self._codec().encode(texts), text, _IDS)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to text, keeping special tokens and replacing end-of-word markers with spaces.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return F.arrow_udf(lambda ids: self._codec().decode(ids), "string")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF, returning a struct of `token_ids` and `decoded`."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._codec().encode(texts)
            fields = {"token_ids": ids, "decoded": self._codec().decode(ids)}
            return pa.record_batch(fields).to_struct_array()

        return map_text_batches(
            encode_and_decode, text, f"token_ids {_IDS}, decoded string"
        )


class Codec:
    """Encodes and decodes Arrow arrays for `BytePairTokenizer`."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._vocabulary = parse_vocabulary(definition)
        self._cached_pieces = CachedEncoder(self._encode_pieces, cache_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a binary array of texts to lists of token ids."""
        return encode_by_pieces(texts, self._cached_pieces)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text by concatenating its token labels."""
        texts = []
        for rows in chunk_rows(list_offsets(token_ids), _TOKENS_PER_DECODE):
            ids = token_ids[rows].flatten().fill_null(-1).to_numpy()
            empty_id = len(self._labels) - 1
            labels = self._labels.take(
                np.where((ids < 0) | (ids > empty_id), empty_id, ids)
            )
            data, offsets = to_flat_bytes(labels)
            text_bytes = to_binary(data, offsets[list_offsets(token_ids[rows])])
            texts += [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())

    @cached_property
    def _automaton(self) -> TokenAutomaton:
        return TokenAutomaton(self._vocabulary)

    @cached_property
    def _labels(self) -> pa.Array:
        labels, suffix = self._vocabulary.labels, self._vocabulary.word_end
        if suffix:
            labels = [
                label[:-1] + b" " if label[1:].endswith(suffix) else label
                for label in labels
            ]
        return pa.array([*labels, b""], pa.binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        splitter = self._vocabulary.splitter
        words = []
        special_tokens = []
        offsets = [0]
        for piece in pieces.to_pylist():
            for index, segment in enumerate(
                splitter.segments(piece.decode(errors="replace"))
            ):
                if index % 2:
                    special_tokens.append(
                        (len(words), self._vocabulary.special_ids[segment])
                    )
                else:
                    words += splitter.words(segment)
            offsets.append(len(words) + len(special_tokens))

        ids, word_offsets = self._encode_words(words)
        positions, special_ids = np.array(special_tokens, np.int64).reshape(-1, 2).T
        counts = np.insert(np.diff(word_offsets), positions, 1)
        return to_lists(
            np.insert(ids, word_offsets[positions], special_ids),
            lengths_to_offsets(counts)[offsets],
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each word's offset into it."""
        ids, offsets = [], [0]
        for word in words:
            ids += self._automaton.encode(word.encode() + self._vocabulary.word_end)
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)


class LibraryCodec(Codec):
    """A codec that delegates BPE merges to the `tokenizers` library, in batches of words."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        super().__init__(definition, cache_bytes)
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer(Tokenizer.from_str(definition).model)
        self._library.pre_tokenizer = CharDelimiterSplit(" ")
        self._spelling = [*bytes_to_unicode()[:-1], " "]
        self._lengths = np.array([len(label) for label in self._vocabulary.labels])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, ids = list(map(str.encode, words)), []
        for batch in batched(words, _WORDS_PER_CALL):
            batch_text = (
                WORD_END.join(batch).decode("latin-1").translate(self._spelling)
            )
            ids += self._library.encode_batch_fast(
                [batch_text], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        word_lengths = np.fromiter(map(len, words), np.int64)
        word_starts = lengths_to_offsets(word_lengths + len(self._vocabulary.word_end))
        return ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), word_starts)
