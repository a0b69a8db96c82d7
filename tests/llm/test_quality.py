import zlib
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.corpus import bounded_sample, held_out, load
from tallymill.llm.models.quality import (
    drop_low_quality,
    fit_quality,
    line_quality,
    quality_score,
)
from tests.helpers import row_multiset, collect_rows
from tests.llm.helpers import CONFLICTING_COLUMN_NAMES, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic low-quality text.
SPAM_TEXT = "BUY!! NOW!! $$$ " * 40


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    return queries.quality_model(spark, larger_dir)


@pytest.fixture(scope="module")
def good_text(stored):
    high_quality_ids = {
        row["doc_id"] for row in stored("labels") if row["quality"] == 1
    }
    texts = (
        row["text"] for row in stored("documents") if row["doc_id"] in high_quality_ids
    )
    return next(text for text in texts if len(text) > 3000)


def test_predicts_held_out_labels(spark, larger_dir, stored):
    true_labels = {row["doc_id"]: row["quality"] for row in stored("labels")}
    rows = collect_rows(queries.quality_scores(spark, larger_dir))
    assert len(rows) == len(stored("documents"))
    for doc_id, is_held_out, score, predicted in rows:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row[1] and true_labels.get(row[0]) == label
        ]
        assert fmean(predicted == label for *_, predicted in held_out_rows) >= 0.9


def test_model_is_invariant_to_partitioning_and_duplicate_labels(
    spark, larger_dir, model
):
    docs_df = load(spark, larger_dir, "documents")
    labels_df = load(spark, larger_dir, "labels")
    duplicated_labels_df = labels_df.union(labels_df).filter(~held_out())
    refitted_model = fit_quality(
        with_conflicting_columns(docs_df).repartition(3), duplicated_labels_df
    )
    assert refitted_model.features == pytest.approx(model.features)


def test_score_is_length_weighted_mean_of_line_scores(documents, model, good_text):
    text = f"{good_text}\n\n" + f"{SPAM_TEXT}\n" * 6
    ((score, line_scores),) = collect_rows(
        documents([(1, text)]).select(
            quality_score("text", model), line_quality("text", model)
        )
    )
    lengths = [len(line) for line in text.encode().splitlines() if line.strip()]
    assert line_scores[1] > 0.9 and line_scores[-1] < 0.1
    assert score == pytest.approx(fmean(line_scores, lengths))


def test_filters_edge_case_rows_by_full_text_quality(documents, model, good_text):
    high_quality_rows = [(1, good_text), (1, good_text), (None, good_text)]
    low_quality_rows = [
        (2, None),
        (3, ""),
        (4, " \n\t"),
        (5, SPAM_TEXT),
        (6, good_text + f"\n{SPAM_TEXT}" * 5000),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(high_quality_rows + low_quality_rows)), model
    )
    assert row_multiset(filtered_df) == row_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in high_quality_rows
    )


def test_score_is_neutral_without_usable_labels(documents, table):
    docs_df = documents([(1, "some text"), (2, None)])
    untrained_model = fit_quality(
        docs_df, table(LABELS_SCHEMA, [(1, None), (None, 1), (7, 0), (2, 0)])
    )
    assert collect_rows(docs_df.select(quality_score("text", untrained_model))) == [
        (0.5,),
        (0.0,),
    ]


def test_sample_is_bounded_and_invariant_to_partitioning(spark):
    df = spark.range(5000).select(F.least("id", F.lit(3000)).alias("id"))
    sample = row_multiset(bounded_sample(df, 50))
    assert len(sample) == sample.total() == 50
    assert sample == row_multiset(bounded_sample(df.repartition(3), 50))
