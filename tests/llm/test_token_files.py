import shutil
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.arrays import lengths_to_offsets
from tallymill.llm.tokens.pfor import decode_blocks, encode_blocks
from tallymill.llm.tokens.shard import ShardReader, ShardWriter
from tallymill.llm.tokens.token_files import read_token_files, write_token_files
from tallymill.llm.tokens.vocabulary import tokenizer_path
from tests.helpers import row_multiset, collect_rows
from tests.llm.helpers import generate_text, with_conflicting_columns


def encode_with_eos(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 150)), max_size=8),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_blocks_round_trip_for_any_bit_width(runs, percentile):
    rng = np.random.default_rng(len(runs))
    values = np.array(
        [n for bits, count in runs for n in rng.integers(2**bits, size=count)], "u4"
    )
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([1000, 1001] * 64)
    values[5] = 1000 + 0b1011_0001
    data, _ = encode_blocks(values)
    header = struct.pack("<IBBB", 1000, 1, 1, 7)
    assert data == header + bytes([0b1010_1010] * 16) + bytes([5]) + bytes([0b101_1000])


def test_shard_index_supports_range_reads():
    sink = pa.BufferOutputStream()
    ids = np.random.default_rng(0).integers(50_000, size=1000).tolist()
    writer = ShardWriter(sink)
    writer.add(pa.array([None, 4]), pa.array([ids[:70], []]))
    writer.add(pa.array([9]), pa.array([ids[70:]]))
    writer.finish()
    buffer = sink.getvalue()

    reader = ShardReader(pa.BufferReader(buffer))
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.offsets.tolist() == [0, 70, 70, 1000]
    for start, stop in [(0, 1000), (128, 256), (127, 129), (999, 1000), (256, 256)]:
        assert reader.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(pa.BufferReader(buffer[:-3]))


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, documents, tmp_path
):
    rows = [(n % 50 - 9, generate_text(n, 30)) for n in range(120)] + [(3, "same")] * 60
    rows += [
        (None, "A <next piece>  <|endoftext|>\xa0 É"),
        (1, None),
        (2, ""),
        (5, "a \x00 b."),
    ]
    rows += [(2**40, generate_text(0, 99_999))]
    output_dir = str(tmp_path / "token files")
    tokenizer_file = tokenizer_path(queries.WORD_TOKENIZER)
    docs_df = with_conflicting_columns(documents(rows))

    write_token_files(
        docs_df, output_dir, tokenizer_file, end_id=1, tokens_per_shard=500
    )
    shard_files = sorted(tmp_path.glob("token files/shards/*.pfor"))
    shutil.copy(
        shard_files[0], shard_files[0].with_name("000000-0000-lost-attempt.pfor")
    )
    actual = sorted(
        collect_rows(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )

    doc_ids, offsets, lengths, ids = zip(*actual)
    assert len(shard_files) > 8
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert offsets == (0, *accumulate(lengths[:-1]))
    assert row_multiset(zip(doc_ids, ids)) == row_multiset(
        zip((r[0] for r in rows), encode_with_eos(r[1] for r in rows))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, output_dir, tokenizer_file, end_id=1)


def test_token_file_round_trip_query_matches_reference(spark, larger_dir, stored):
    docs = sorted(stored("documents"), key=lambda doc: doc["doc_id"])
    encoded = encode_with_eos(doc["text"] for doc in docs)
    assert row_multiset(
        queries.token_file_round_trip(spark, larger_dir)
    ) == row_multiset(
        (
            doc["doc_id"],
            offset,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc, ids, offset in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    )
