import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallymill.llm.dedup.exact import drop_duplicates, mark_duplicates
from tallymill.plans.skew import MIN_ROWS_SETTING
from tests.helpers import row_multiset, collect_rows
from tests.llm.helpers import CONFLICTING_COLUMN_NAMES, with_conflicting_columns


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return [
        (member_id, max(ids), len(ids), member_id == max(ids))
        for ids in groups.values()
        for member_id in ids
    ]


def test_handles_texts_that_end_or_differ_at_radix_digit_boundaries(documents):
    # Radix digits of 2, 16 and 128 bytes end at byte offsets 2, 18 and 146.
    rng = random.Random(1)
    prefixes = ["a" * length for length in (0, 1, 2, 3, 17, 18, 19, 145, 146)]
    texts = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", "\x00", " ", "A", "é", "é")
    ]
    rows = list(enumerate(rng.choices([None, *texts], k=150), start=-20))
    assert row_multiset(
        mark_duplicates(documents(rows), first_digit_bytes=2)
    ) == row_multiset(reference_exact_dedup(rows))


def test_preserves_text_when_radix_digits_split_multibyte_characters(documents):
    texts = [
        prefix + suffix
        for prefix in ("", "aé", "a" + "語" * 9)
        for suffix in ("", "é", "🙂" * 40)
    ]
    rows = list(enumerate(texts * 2))
    assert row_multiset(
        drop_duplicates(documents(rows), first_digit_bytes=2)
    ) == row_multiset(rows[len(texts) :])


def test_compares_very_long_texts_in_full(documents):
    long_text = "x" * 1_500_000
    rows = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text + "a"),
        (4, long_text),
    ]
    marked_df = mark_duplicates(documents(rows), first_digit_bytes=1 << 19)
    assert row_multiset(marked_df) == row_multiset(reference_exact_dedup(rows))


def test_split_hot_key_forms_single_duplicate_group(documents, as_if_large):
    rows = [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(300)]
    assert row_multiset(mark_duplicates(documents(rows))) == row_multiset(
        reference_exact_dedup(rows)
    )


def test_distributes_small_group_of_long_duplicates_across_tasks(documents, configure):
    configure(MIN_ROWS_SETTING, "1000")
    rows = [(n, "x" * 100_000) for n in range(60)]
    marked_df = mark_duplicates(documents(rows), first_digit_bytes=1 << 14)
    assert row_multiset(marked_df) == row_multiset(reference_exact_dedup(rows))
    # Each task in the last level writes one file, so rows per file equals rows per task.
    assert max(row_multiset(marked_df.select(F.input_file_name())).values()) < 30


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(documents):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (2, ""),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(rows))
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, "a"), (1, "b"), (None, "c"), (3, None)]
    assert row_multiset(deduped_df) == row_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_output_columns_overwrite_conflicting_input_columns(documents):
    marked_df = mark_duplicates(with_conflicting_columns(documents([(7, "a")])))
    assert collect_rows(marked_df.select("doc_id", "keep_id", "kept", "bucket")) == [
        (7, 7, True, "bucket")
    ]
