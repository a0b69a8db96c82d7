from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymill.functions.numbers import Band, band_label, choose_by_parity, integer_mean
from tallymill.functions.parsing import UNPADDED_DATE_PATTERN, parse
from tallymill.functions.periods import period_start, window_starts
from tallymill.functions.text import field, fields, words
from tests.helpers import utc_timestamp, collect_rows


@pytest.fixture
def evaluate(table):
    """Return a function that maps each input value to the result of a column expression."""

    def evaluate(build_expr, data_type, values):
        df = table(f"x {data_type}", ((value,) for value in values))
        return dict(collect_rows(df.select("x", build_expr(F.col("x")).alias("y"))))

    return evaluate


def test_words_drops_only_trailing_empty_tokens(evaluate):
    expected = {
        " a  b  ": ("", "a", "", "b"),
        "": ("",),
        "  ": (),
        "a\tb\t": ("a\tb\t",),
    }
    assert evaluate(words, "string", expected) == expected


def test_words_can_keep_trailing_empty_tokens(evaluate):
    expected = {"a  b  ": ("a", "", "b", "", ""), "": ("",), "  ": ("", "", "")}
    assert (
        evaluate(lambda x: words(x, keep_trailing=True), "string", expected) == expected
    )


@pytest.mark.parametrize("separator", [" ", "\t", "|", ".", "\\", "\x01"])
def test_fields_match_python_split(table, separator):
    texts = [
        text.replace("_", separator)
        for text in ("", "a", "_", "a_b", "a__", '"a_b"_c_d')
    ]
    line = F.col("line")
    fields_df = table("line string", zip(texts)).select(
        fields(line, separator), *(field(line, index, separator) for index in range(3))
    )
    expected = [text.split(separator) for text in texts]
    assert collect_rows(fields_df) == collect_rows(
        (parts, *(parts + [None] * 2)[:3]) for parts in expected
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "int",
            {"+7": 7, "007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 7", "7\n", "7.0"],
        ),
        (
            "bigint",
            {"4294967296": 2**32},
            ["9223372036854775808", "", "-", "\u0667", None],
        ),
        ("double", {"1.5": 1.5, "-2e3": -2000.0, ".5": 0.5}, ["NaN", "1d", "1,5"]),
        ("boolean", {"true": True, "false": False}, ["yes", "1", "truefalse"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-3-1", "0000-01-01"],
        ),
    ],
)
def test_parse_accepts_only_strictly_valid_values(evaluate, kind, good, bad):
    expected = good | dict.fromkeys(bad)
    assert evaluate(lambda x: parse(x, kind), "string", expected) == expected


def test_parse_accepts_custom_pattern(evaluate):
    expected = {
        "2024-3-1": date(2024, 3, 1),
        "2024-03-01": date(2024, 3, 1),
        "2024-3": None,
    }
    assert (
        evaluate(lambda x: parse(x, "date", UNPADDED_DATE_PATTERN), "string", expected)
        == expected
    )


def test_band_label_returns_default_outside_all_bands(evaluate):
    bands = [Band("high", 90, 100), Band("middle", 80, 89)]
    expected = {
        100: "high",
        90: "high",
        89: "middle",
        79: "low",
        101: "low",
        None: "low",
    }
    assert evaluate(lambda x: band_label(x, bands, "low"), "int", expected) == expected


def test_parity_of_negative_numbers_zero_and_null(evaluate):
    expected = {0: "even", -3: "odd", -4: "even", 7: "odd", None: None}
    assert (
        evaluate(lambda x: choose_by_parity(x, "even", "odd"), "int", expected)
        == expected
    )


def test_integer_mean_truncates_toward_zero_without_precision_loss(table):
    sums_df = table("total bigint, n bigint", [(7, 2), (-7, 2), (2**62 + 1, 1), (0, 0)])
    means_df = sums_df.select(integer_mean(F.col("total"), F.col("n")))
    assert collect_rows(means_df) == [(3,), (-3,), (2**62 + 1,), (None,)]


def test_periods_are_epoch_aligned_including_negative_timestamps(evaluate):
    expected = {
        utc_timestamp(3599.999999): utc_timestamp(0),
        utc_timestamp(3600): utc_timestamp(3600),
        utc_timestamp(-0.5): utc_timestamp(-3600),
    }
    assert evaluate(lambda x: period_start(x, 3600), "timestamp", expected) == expected


def test_window_starts_returns_all_windows_containing_timestamp(evaluate):
    expected = {
        utc_timestamp(7): (utc_timestamp(6), utc_timestamp(4), utc_timestamp(2)),
        utc_timestamp(8): (utc_timestamp(8), utc_timestamp(6), utc_timestamp(4)),
    }
    assert evaluate(lambda x: window_starts(x, 6, 2), "timestamp", expected) == expected
    with pytest.raises(ValueError, match="multiple"):
        window_starts(F.col("x"), 5, 2)
