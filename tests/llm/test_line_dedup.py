import random
import re

from tallymill.llm.dedup.lines import remove_repeated_lines
from tests.helpers import row_multiset, physical_plan, collect_rows
from tests.llm.helpers import with_conflicting_columns


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            content = tuple(lines[index] for index in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


def test_matches_sequential_reference(documents, either_size):
    rng = random.Random(2)
    passages = ["a", "b", "c", "d", "A", "a ", "", " ", "very\ncommon\nfooter"]
    rows = [
        (n, "\n".join(rng.choices(passages, k=rng.randrange(12)))) for n in range(90)
    ]
    deduped_df = remove_repeated_lines(documents(rows[::-1]))
    assert row_multiset(
        deduped_df.select("doc_id", "text", "n_removed")
    ) == row_multiset(reference_line_dedup(rows))
    assert not re.search("Python|Arrow", physical_plan(deduped_df))


def test_merges_overlapping_spans_and_keeps_repeats_shorter_than_window(documents):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\na\nb\nz\nb\nc\nd")]
    assert row_multiset(remove_repeated_lines(documents(rows))) == row_multiset(
        [(1, "a\nb\nc\nd", 4, 0, []), (2, "x\ny\na\nb\nz", 13, 8, [(1, 5), (10, 12)])]
    )


def test_handles_nulls_duplicate_rows_and_conflicting_columns(documents):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "d\ne\nf"),
        (2, "d\ne\nf"),
        (3, None),
        (4, ""),
    ]
    deduped_df = remove_repeated_lines(with_conflicting_columns(documents(rows)))
    expected = [(None, "a\nb\nc", 3), (1, "", 3), (3, None, 0), (4, "", 0)]
    expected += [(2, "d\ne\nf", 3)] * 2
    assert row_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "lines")
    ) == row_multiset((*row, "lines") for row in expected)


def test_deduplicates_lines_within_large_document(documents):
    text = "\n".join(f"a\nb\nc\nline {index}" for index in range(30_000))
    ((deduped_text, n_removed),) = collect_rows(
        remove_repeated_lines(documents([(1, text)])).select("text", "n_removed")
    )
    assert deduped_text.split("\n") == [
        "a",
        "b",
        "c",
        *(f"line {index}" for index in range(30_000)),
    ]
    assert n_removed == 3 * 29_999
