import pytest

from tallymill.jobs.words import counting, duckdb_sql, queries
from tests.helpers import row_multiset, collect_rows, run_duckdb, write_text

TEXT_LINES = ["red fox", "red owl", "red elk", "grey owl"]


def test_saves_word_counts_and_returns_matching_histogram(spark, lines, folder):
    histogram_df = counting.save_counts_and_histogram(
        lines(*TEXT_LINES), folder("counts")
    )
    counts = dict(collect_rows(spark.read.parquet(folder("counts"))))
    assert counts == {"red": 3, "owl": 2, "fox": 1, "elk": 1, "grey": 1}
    assert row_multiset(histogram_df) == row_multiset([(1, 3), (2, 1), (3, 1)])


def test_word_count_reads_raw_text_files_in_place(spark, folder):
    write_text(folder("data/text_lines/a.txt"), "red owl red")
    assert dict(collect_rows(queries.word_count(spark, folder("data")))) == {
        "red": 2,
        "owl": 1,
    }


def test_keep_most_frequent_breaks_ties_lexicographically(lines, either_size):
    top_words_df = counting.keep_most_frequent(lines(*TEXT_LINES), count=3)
    assert row_multiset(top_words_df.select("word")) == {
        ("red",): 3,
        ("owl",): 2,
        ("elk",): 1,
    }


@pytest.mark.parametrize("data", ["larger_dir", "odd_dir"])
def test_frequent_words_approx_has_full_recall_and_bounded_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = dict(collect_rows(run_duckdb(data_dir, duckdb_sql.WORD_COUNT)))
    total = sum(exact_counts.values())
    approx_counts = dict(collect_rows(queries.frequent_words_approx(spark, data_dir)))

    assert {
        word for word, count in exact_counts.items() if count >= total / 1000
    } <= approx_counts.keys()
    for word, estimate in approx_counts.items():
        assert exact_counts[word] >= total / 2000 >= abs(estimate - exact_counts[word])
