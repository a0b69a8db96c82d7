"""Corpus-wide deduplication of multi-line passages, using only built-in DataFrame functions.

Each sliding window of three lines is hashed to find the first occurrence of every hash. The line
ranges of later occurrences are merged into spans and removed. Finding the spans shuffles only
hashes and positions; the texts are shuffled once, for the join with the spans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join
from tallymill.plans.reuse import with_columns_evaluated_once, saved

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate passages from each `text` and add `n_lines`, `n_removed` and `removed`.

    Lines are split on line feeds and compared byte for byte. Windows skip blank lines, which are
    dropped only if they fall inside a removed window. Occurrences are ordered by `doc_id` (nulls
    first), then by position, so duplicates within a document are removed too. `removed` lists the
    zero-based `first` and `last` line of each span.

    Null text stays null and, like empty text, has no lines. Different texts with the same id are
    ordered by hash. Rows with the same id and text are treated as one document and all get the
    same result. Input columns that share a name with the added columns are overwritten.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("document")
    windows = saved(
        _windows(docs.select(doc_key, "text"), window_lines), "line-windows"
    )
    spans = saved(_duplicate_spans(windows), "line-spans")

    df = docs.select(doc_key, F.struct("*").alias("row"))
    df = join(
        df, spans, ["document"], "left", right_is_unique=True, may_broadcast=False
    )
    df = with_columns_evaluated_once(
        df, lines=_split_lines(F.col("row.text")), cut=F.coalesce("spans", F.array())
    )
    df = with_columns_evaluated_once(
        df, kept=_lines_outside_spans(F.col("lines"), F.col("cut"))
    )
    n_lines = F.zeroifnull(F.array_size("lines"))
    result = (
        F.col("row")
        .withField("text", F.array_join("kept", "\n"))
        .withField("n_lines", n_lines.cast("bigint"))
        .withField(
            "n_removed", (n_lines - F.zeroifnull(F.array_size("kept"))).cast("bigint")
        )
        .withField("removed", F.col("cut"))
    )
    return df.select(result.alias("row")).select("row.*")


def _split_lines(text: Column) -> Column:
    return F.when(text == "", F.array()).otherwise(F.split(text, "\n"))


def _windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its `digest` and `place` (document, first and last line)."""
    numbered_lines = F.transform(
        _split_lines(F.col("text")),
        lambda line, i: F.struct(line.alias("line"), i.alias("no")),
    )
    df = with_columns_evaluated_once(
        docs, filled=F.filter(numbered_lines, lambda x: x["line"].rlike(r"\S"))
    )
    non_blank = F.col("filled")

    def build_window(last: Column, index: Column) -> Column:
        lines = (non_blank[index + offset]["line"] for offset in range(window_lines))
        # Use a 128-bit hash: 64 bits would produce collisions at a trillion windows.
        digest = F.unhex(F.md5(F.concat_ws("\n", *lines))).alias("digest")
        position = F.struct(
            "document", non_blank[index]["no"].alias("first"), last.alias("last")
        )
        return F.struct(digest, position.alias("place"))

    last_line_numbers = F.slice(non_blank["no"], window_lines, F.array_size(non_blank))
    return df.select(F.inline(F.transform(last_line_numbers, build_window)))


def _duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return each `document` that repeats earlier windows, with the `spans` of those duplicates."""
    repeated = (
        windows.groupBy("digest")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    occurrences = join(
        windows, repeated, ["digest"], right_is_unique=True, may_broadcast=False
    )
    duplicates = occurrences.filter(F.col("place") != F.col("earliest")).select(
        "place.*"
    )
    line_ranges = F.sort_array(F.collect_set(F.struct("first", "last"))).alias(
        "covered"
    )
    ranges_by_doc = duplicates.groupBy("document").agg(line_ranges)
    return ranges_by_doc.select("document", _merged(F.col("covered")).alias("spans"))


def _merged(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. `windows` must be sorted."""

    def has_gap_after(index: Column) -> Column:
        has_gap = F.get(windows, index + 1)["first"] > F.get(windows, index)["last"] + 1
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter(windows, lambda _, index: has_gap_after(index - 1)),
        F.filter(windows, lambda _, index: has_gap_after(index)),
        lambda start, end: F.struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines that are not covered by any span."""
    starts = F.array_prepend(F.transform(spans, lambda span: span["last"] + 1), 0)
    stops = F.array_append(spans["first"], F.array_size(lines))
    gaps = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.flatten(gaps)
