"""A binary shard format for document token ids that supports random access.

All fields are little-endian. File layout:

    data: the concatenated token ids of all documents, encoded as `pfor` blocks
    block index: the byte offset of each block, plus the end offset of the last, i64
    document index: per document, its id i64, validity flag u8, and end token offset i64
    footer: the block and document counts, i64, and the eight `MAGIC` bytes
"""

import struct

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import list_offsets, lengths_to_offsets
from tallymill.llm.tokens.pfor import (
    BLOCK_VALUES,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)

MAGIC = b"TOKPFOR1"

_DOCUMENT = np.dtype([("doc_id", "<i8"), ("named", "?"), ("end", "<i8")])
_BLOCK_START = np.dtype("<i8")
_FOOTER = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class ShardWriter:
    """Streams blocks to `sink`, keeping only the block and document indexes in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float = PERCENTILE):
        self._sink, self._percentile = sink, percentile
        self._block_sizes, self._documents = [], []
        self._pending = np.empty(0, np.uint32)
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        """Append documents to the shard. A block may span multiple documents."""
        documents = np.empty(len(doc_ids), _DOCUMENT)
        documents["doc_id"], documents["named"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["end"] = self.n_tokens + list_offsets(token_ids)[1:]
        self._documents.append(documents.tobytes())

        ids = token_ids.flatten().cast(pa.uint32()).to_numpy()
        self.n_documents, self.n_tokens = self.n_documents + len(
            doc_ids
        ), self.n_tokens + len(ids)
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(ids, [len(ids) - len(ids) % BLOCK_VALUES])
        self._write(full_blocks)

    def finish(self) -> None:
        """Write the last block, the indexes and the footer."""
        self._write(self._pending)
        block_offsets = lengths_to_offsets(np.concatenate(self._block_sizes)).astype(
            _BLOCK_START
        )
        footer = struct.pack(_FOOTER, len(block_offsets) - 1, self.n_documents, MAGIC)
        self._sink.write(b"".join([block_offsets.tobytes(), *self._documents, footer]))

    def _write(self, ids: np.ndarray) -> None:
        blocks, sizes = encode_blocks(ids, self._percentile)
        self._sink.write(blocks)
        self._block_sizes.append(sizes)


class ShardReader:
    """Reads token ranges from a shard and exposes its `doc_ids` and their token `offsets`."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete file of token ids")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER, footer)
        index_size = (
            n_blocks + 1
        ) * _BLOCK_START.itemsize + n_documents * _DOCUMENT.itemsize
        indexes = source.read_at(index_size, footer_offset - index_size)
        self._block_starts = np.frombuffer(indexes, _BLOCK_START, n_blocks + 1)
        documents = np.frombuffer(indexes, _DOCUMENT, offset=self._block_starts.nbytes)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["named"])
        self.offsets = np.concatenate([[0], documents["end"]])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [start, stop), fetching only the required blocks."""
        first_block = start // BLOCK_VALUES
        bounds = self._block_starts[first_block : -(-stop // BLOCK_VALUES) + 1]
        data = self._source.read_at(bounds[-1] - bounds[0], bounds[0])
        base_offset = first_block * BLOCK_VALUES
        return decode_blocks(data, bounds[:-1] - bounds[0])[
            start - base_offset : stop - base_offset
        ]
