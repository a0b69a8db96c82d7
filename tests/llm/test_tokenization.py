"""Compare the automaton and transducer with the reference `tokenizers` library on synthetic text."""

import hashlib
import json
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallymill.llm import queries
from tallymill.llm.tokens.automaton import START_STATE, TokenAutomaton
from tallymill.llm.tokens.bpe import BytePairTokenizer, Codec, LibraryCodec
from tallymill.llm.tokens.counting import TokenCounter
from tallymill.llm.tokens.pieces import TOKEN_IDS, CachedEncoder
from tallymill.llm.tokens.vocabulary import (
    parse_vocabulary,
    read_definition,
    tokenizer_path,
)
from tests.helpers import row_multiset, physical_plan, collect_rows
from tests.llm.helpers import to_binary_array, generate_text

FRAGMENTS = [
    *" \n\t\r'lreSa1!.(\x00\x1c\x85\xa0᠎ 　½Éİ中😀́Σ",
    *(
        "  ",
        "'s",
        "'re",
        "'l",
        "the",
        "23",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ),
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)
LONG_TEXTS = [
    generate_text(1, 40_000),
    generate_text(2, 5000).replace(" ", ""),
    "x" + "a" * 30_000,
    "ab" * 9001 + " " * 3000 + "=-=" * 2000 + "7" * 999,
]


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def agree(request):
    """Return a function asserting that automaton IDs and transducer counts match the reference."""
    definition = read_definition(tokenizer_path(request.param))
    reference = Tokenizer.from_str(definition)
    codecs = [Codec(definition), LibraryCodec(definition)]
    # Tiny chunks split nearly every word, and the low limit forces repeated transition cache evictions.
    counters = TokenCounter(definition), TokenCounter(
        definition, 3, max_transitions=500
    )

    def assert_matches_reference(texts):
        expected = reference_token_ids(reference, texts)
        for codec in codecs:
            assert codec.encode(to_binary_array(texts)).to_pylist() == expected
        for counter in counters:
            assert counter.count(to_binary_array(texts)).to_pylist() == list(
                map(len, expected)
            )

    return assert_matches_reference


@settings(deadline=None, max_examples=100)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=12))
def test_tokenization_of_edge_case_texts_matches_reference(agree, texts):
    agree(texts)


def test_tokenization_of_long_texts_words_and_runs_matches_reference(agree):
    agree(LONG_TEXTS)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_canonical_tokenizations_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = {
        token: n
        for n, token in enumerate([*pre_tokenizers.ByteLevel.alphabet(), *tokens[2:]])
    }
    reference = Tokenizer(models.BPE(vocab, merges))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    automaton = TokenAutomaton(parse_vocabulary(reference.to_str()))

    sequences = list(product(tokens, repeat=3))
    words = ["".join(sequence) for sequence in sequences]
    reference_ids = reference_token_ids(reference, words)
    for sequence, word, expected in zip(sequences, words, reference_ids):
        token_ids = [vocab[token] for token in sequence]
        state = START_STATE
        for token_id in token_ids:
            has_transition = state is not None and automaton.has_arc(state, token_id)
            state = automaton.target[token_id] if has_transition else None
        assert (state is not None) == (token_ids == expected)
        assert automaton.encode(word.encode()) == expected
    counts = TokenCounter(reference.to_str(), chunk_characters=2).count(
        to_binary_array(words)
    )
    assert counts.to_pylist() == list(map(len, reference_ids))


def test_cache_eviction_does_not_change_results():
    def encode_as_lengths(pieces):
        return pa.array([[len(piece)] for piece in pieces.to_pylist()], TOKEN_IDS)

    cached_encoder = CachedEncoder(encode_as_lengths, cache_bytes=200)
    for seed in range(5):
        pieces = to_binary_array(generate_text(seed, 100).split())
        assert cached_encoder(pieces) == encode_as_lengths(pieces)


def test_parse_vocabulary_rejects_options_that_change_token_ids():
    config = json.loads(read_definition(tokenizer_path(queries.BYTE_TOKENIZER)))
    with pytest.raises(ValueError, match="word patterns"):
        parse_vocabulary(json.dumps({**config, "normalizer": {"type": "NFKC"}}))
    with pytest.raises(ValueError, match="dropout"):
        parse_vocabulary(
            json.dumps({**config, "model": {**config["model"], "dropout": 0.1}})
        )


def test_decoding_arbitrary_ids_matches_reference(spark, table):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=length) for length in range(40)
    ]
    tokenizer = BytePairTokenizer(spark, path)
    reference = Tokenizer.from_file(path)
    df = table("ids array<int>", zip([*id_lists, None, [None, -1]])).coalesce(1)
    expected = [*reference.decode_batch(id_lists, skip_special_tokens=False), "", ""]
    assert collect_rows(df.select(tokenizer.decode("ids"))) == list(zip(expected))


def test_column_encode_decode_round_trip_is_lossless(spark, documents):
    tokenizer = BytePairTokenizer(spark, tokenizer_path(queries.BYTE_TOKENIZER))
    texts = [None, "", " a  b<|endoftext|>\r\n😀", " a  b<|endoftext|>\r\n😀"]
    docs_df = documents(enumerate(texts)).coalesce(1)
    decoded_df = docs_df.select(tokenizer.decode(tokenizer.encode("text")))
    assert collect_rows(decoded_df) == [(text or "",) for text in texts]


def test_byte_pair_round_trip_query_matches_reference(spark, larger_dir, stored):
    reference = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    docs = stored("documents")
    expected = (
        (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc, ids in zip(
            docs, reference_token_ids(reference, [doc["text"] for doc in docs])
        )
    )
    result_df = queries.byte_pair_round_trip(spark, larger_dir)
    assert row_multiset(result_df) == row_multiset(expected)
    assert physical_plan(result_df).count("ArrowEvalPython") == 1


def test_token_counts_query_matches_reference(spark, larger_dir, stored):
    reference = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    docs = stored("documents")
    assert row_multiset(queries.token_counts(spark, larger_dir)) == row_multiset(
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 2048)
        for doc, ids in zip(
            docs, reference_token_ids(reference, [doc["text"] for doc in docs])
        )
    )
