import inspect
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm import duckdb_sql, queries
from tallymill.llm.corpus import SCHEMAS
from tallymill.llm.tokens.vocabulary import tokenizer_path
from tallymill.sources.datasets import dataset_path
from tests.helpers import row_multiset, collect_rows
from tests.llm.helpers import CONFLICTING_COLUMN_NAMES, run_duckdb

EXPECTED_SCHEMAS = {
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "exact_duplicate_groups": (
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    ),
    "byte_pair_round_trip": (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    "page_main_texts": "page_id bigint, url string, text string, n_chars bigint",
    "token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "token_file_round_trip": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "benchmark_contamination": (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
    "texts_without_repeated_lines": "doc_id bigint, text string, n_lines bigint, n_removed bigint",
}
QUERIES_WITH_SQL = [
    name for name in EXPECTED_SCHEMAS if hasattr(duckdb_sql, name.upper())
]


@pytest.fixture
def corpus(tmp_path, larger_dir):
    """Return a factory that writes rows to a corpus directory, adding conflicting columns."""

    def write_corpus(**tables):
        for name in SCHEMAS:
            schema = pq.read_schema(dataset_path(larger_dir, name)).remove_metadata()
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            for column in (
                column
                for column in CONFLICTING_COLUMN_NAMES
                if column not in schema.names
            ):
                arrow_table = arrow_table.append_column(
                    column, pa.repeat(column, arrow_table.num_rows)
                )
            pq.write_table(arrow_table, dataset_path(str(tmp_path), name))
        return str(tmp_path)

    return write_corpus


def run_all_queries(spark, data_dir):
    """Run every query, check its schema and return the collected rows by query name.

    Queries run concurrently because small jobs spend most of their time waiting.
    """

    def run_query(name):
        result_df = getattr(queries, name)(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
        return collect_rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_query, EXPECTED_SCHEMAS)))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_reference(spark, larger_dir, name):
    expected = run_duckdb(larger_dir, getattr(duckdb_sql, name.upper()))
    assert row_multiset(getattr(queries, name)(spark, larger_dir)) == row_multiset(
        expected
    )


def test_empty_tables_produce_empty_results(spark, corpus):
    data_dir = corpus()
    assert not any(run_all_queries(spark, data_dir).values())
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_queries_return_one_row_per_edge_case_input_row(spark, corpus):
    texts = [
        (None, None),
        (None, "a b"),
        (1, ""),
        (2, "a b"),
        (2, "a b"),
        (2, " \n"),
        (-3, "\x00"),
    ]
    data_dir = corpus(
        documents=[{"doc_id": n, "text": text, "lang": text} for n, text in texts],
        pages=[{"page_id": n, "html": text} for n, text in texts],
        benchmark=[{"item_id": n, "text": text} for n, text in texts],
        labels=[
            {"doc_id": n, "quality": quality}
            for n, _ in texts
            for quality in (None, 0, 1)
        ],
    )
    results = run_all_queries(spark, data_dir)
    for rows in results.values():
        assert row_multiset(row[:1] for row in rows) == row_multiset(
            row[:1] for row in texts
        )
    assert {row[1:4] for row in results["benchmark_contamination"]} == {
        (0, 0, 0),
        (2, 2, 2),
    }


def test_pipeline_drops_only_low_quality_duplicate_and_contaminated_documents(
    spark, corpus, stored
):
    docs = stored("documents")
    labels = stored("labels")
    quality_by_id = {row["doc_id"]: row["quality"] for row in labels}
    low_quality = [
        row
        for row in docs
        if quality_by_id.get(row["doc_id"]) == 0 and len(row["text"]) > 500
    ]
    # Deduplicate by suffix so that the high-quality documents are all distinct.
    high_quality = {
        row["text"][-40:]: row for row in docs if quality_by_id.get(row["doc_id"]) == 1
    }
    high_quality = [row for row in high_quality.values() if len(row["text"]) > 500]
    exact_dup_source, near_dup_source, contaminated = sorted(
        high_quality, key=lambda row: -len(row["text"])
    )[:3]
    injected_docs = [
        {**exact_dup_source, "doc_id": 10_001},
        {**exact_dup_source, "doc_id": 10_001},
        {
            **near_dup_source,
            "doc_id": 10_002,
            "text": near_dup_source["text"].replace(" ", "  ", 1) + " end",
        },
        {"doc_id": 10_003, "text": None},
    ]
    benchmark = [
        {"item_id": 1, "text": " ".join(contaminated["text"].split()[700:715])}
    ]
    data_dir = corpus(
        documents=high_quality + low_quality + injected_docs,
        labels=labels,
        benchmark=benchmark,
    )

    result = collect_rows(corpus_pipeline.run(spark, data_dir))

    expected_docs = [
        row for row in high_quality if row not in (exact_dup_source, contaminated)
    ] + injected_docs[:1]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    encodings = reference_tokenizer.encode_batch(
        [row["text"] for row in expected_docs], add_special_tokens=False
    )
    assert {row[0] for row in result} == {row["doc_id"] for row in expected_docs}
    assert row_multiset(result) == row_multiset(
        (row["doc_id"], encoding.ids, len(encoding.ids), True)
        for row, encoding in zip(expected_docs, encodings)
    )


def test_resumed_run_skips_completed_stages(spark, corpus, folder, monkeypatch):
    data_dir = corpus(documents=[{"doc_id": n} for n in range(4)])
    first_stage = Mock(
        side_effect=lambda spark, docs, sf_dir: docs.filter("doc_id > 0")
    )
    second_stage = Mock(side_effect=ConnectionError)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, data_dir, folder("work"))

    second_stage.side_effect = lambda spark, docs, sf_dir: docs.filter(
        "doc_id < 3"
    ).select("doc_id")
    assert row_multiset(
        corpus_pipeline.run(spark, data_dir, folder("work"))
    ) == row_multiset([(1,), (2,)])
    first_stage.assert_called_once()


def test_stages_have_same_signature():
    for _, stage in corpus_pipeline.STAGES:
        assert list(inspect.signature(stage).parameters) == ["spark", "docs", "sf_dir"]
