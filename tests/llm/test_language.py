import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.models.language import (
    fit_languages,
    identify_language,
    with_language,
)
from tests.helpers import row_multiset, collect_rows
from tests.llm.helpers import generate_text, with_conflicting_columns

TRAINING_SCHEMA = "lang string, text string"


def reference_code_length(training_texts, text, order):
    def get_context_byte_pairs(text):
        data = b"\xff" * order + text.encode()
        return [(data[end - order : end], data[end]) for end in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for offset in range(order + 1):
            context_counts[context[offset:]][byte] += 1

    def get_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[offset:]] for offset in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(get_probability(*pair)) for pair in get_context_byte_pairs(text)
    )


def predict_languages(documents, model, texts):
    docs_df = with_conflicting_columns(documents(enumerate(texts))).coalesce(1)
    return [
        prediction
        for (prediction,) in collect_rows(
            docs_df.select(identify_language("text", model))
        )
    ]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(table, documents, order):
    training_texts = [generate_text(1, 200), generate_text(2, 50), "é\x00"]
    texts = [generate_text(3, 30), training_texts[1], "q", "thé \x00 中"]
    model = fit_languages(
        table(TRAINING_SCHEMA, [("xx", text) for text in training_texts]), order
    )
    assert [
        bits for *_, bits in predict_languages(documents, model, texts)
    ] == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


def test_retains_rare_ngrams_in_large_training_set(table, documents):
    training_texts = [generate_text(1, 100_000), "quiz"]
    texts = ["quiz", generate_text(2, 30)]
    model = fit_languages(
        table(TRAINING_SCHEMA, [("xx", text) for text in training_texts])
    )
    assert [
        bits for *_, bits in predict_languages(documents, model, texts)
    ] == pytest.approx(
        [reference_code_length(training_texts, text, model.order) for text in texts]
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_join_based_code_lengths_match_reference(table, documents, order):
    training_by_lang = {
        "xx": [generate_text(1, 200), "é\x00"],
        "yy": [generate_text(2, 50), "quiz"],
    }
    texts = [generate_text(3, 30), generate_text(2, 50), "q", "thé \x00 中"]
    rows = [
        (lang, text) for lang, samples in training_by_lang.items() for text in samples
    ]
    model = fit_languages(table(TRAINING_SCHEMA, rows), order, max_nodes=10)
    predictions_df = with_language(documents(enumerate(texts)), model, "found")
    predictions = dict(collect_rows(predictions_df.select("text", "found")))
    for text in texts:
        bits, lang = min(
            (reference_code_length(training_by_lang[label], text, order), label)
            for label in training_by_lang
        )
        assert predictions[text][::2] == (lang, pytest.approx(bits))


def test_join_based_predictions_match_broadcast_predictions(table, as_if_large):
    training_df = table(
        TRAINING_SCHEMA,
        [("b", "aa"), ("a", "aa"), ("z", "zz"), (None, "qq"), ("e", "")],
    )
    rows = [(None, None), (1, ""), (1, "12 ?"), (2, "zz a"), *[(None, "aa" * 99)] * 30]
    docs_df = with_conflicting_columns(table("doc_id bigint, text string", rows))
    joined_df = with_language(docs_df, fit_languages(training_df, max_nodes=1), "found")
    broadcast_df = with_language(docs_df, fit_languages(training_df), "found")
    assert joined_df.dtypes == broadcast_df.dtypes
    rounded = F.struct(
        "found.lang", F.round("found.score", 9), F.round("found.bits", 6)
    )
    assert row_multiset(joined_df.withColumn("found", rounded)) == row_multiset(
        broadcast_df.withColumn("found", rounded)
    )


def test_trees_exceeding_max_nodes_are_not_pruned_or_broadcast(table):
    training_df = table(TRAINING_SCHEMA, [("xx", generate_text(1, 3000))])
    model, (tree,) = (
        fit_languages(training_df, max_nodes=400),
        fit_languages(training_df).trees(),
    )
    assert model.trees is None
    assert model.nodes.count() == tree.size > 400
    with pytest.raises(ValueError, match="with_language"):
        identify_language("text", model)


def test_tree_probabilities_sum_to_one(table):
    (tree,) = fit_languages(
        table(TRAINING_SCHEMA, [("xx", generate_text(1, 3000))])
    ).trees()
    for context in (b" th", b"her", b"qqq", b"\xff\xff\xff"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_language_accuracy_on_held_out_documents(spark, larger_dir, stored):
    true_labels = {row["doc_id"]: row["lang"] for row in stored("documents")}
    rows = collect_rows(queries.document_languages(spark, larger_dir))
    assert len(rows) == len(true_labels)
    assert (
        fmean(
            lang == true_labels[doc_id]
            for doc_id, is_held_out, lang, _ in rows
            if is_held_out
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_handles_edge_case_texts_ties_and_missing_labels(table, documents):
    rows = [("b", "aa"), ("a", "aa"), ("z", "zz"), (None, "qq"), ("n", None), ("e", "")]
    model = fit_languages(with_conflicting_columns(table(TRAINING_SCHEMA, rows)))
    texts = [None, "", "12 ?", "aa" * 99, "a" * 2_200_000 + "z" * 2_300_000]
    predictions = predict_languages(documents, model, texts)
    assert predictions[:3] == [("und", 0.0, None)] * 3
    assert [prediction[:2] for prediction in predictions[3:]] == [
        ("a", 0.5),
        ("z", 1.0),
    ]


def test_empty_model_predicts_undetermined(table, documents):
    model = fit_languages(table(TRAINING_SCHEMA, []))
    assert predict_languages(documents, model, ["text"]) == [("und", 0.0, None)]
