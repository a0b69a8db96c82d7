"""Tests for text, JSON and columnar file I/O. The malformed lines are synthetic test data."""

from datetime import date
from itertools import product

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tallymill.sources.files import FORMATS, read_files, write_files
from tallymill.sources.folders import Folder, to_local_path
from tallymill.sources.json_lines import infer_field_types, parse_json_lines
from tallymill.sources.text import parse_delimited, read_lines, write_lines
from tests.helpers import utc_timestamp, row_multiset, collect_rows
from tests.odd_data import EDGE_CASE_NAMES


@pytest.mark.parametrize("file_format", FORMATS)
def test_file_formats_round_trip(spark, table, folder, file_format):
    special_strings = map(
        "".join, product(['"', ",", "\\", "\n", "\r", " ", "a"], repeat=3)
    )
    rows = [
        (name, utc_timestamp(1.000001), None)
        for name in [*EDGE_CASE_NAMES, *special_strings]
    ]
    df = table("name string, time timestamp, age int", [*rows, (None, None, None)] * 2)
    write_files(df, folder("out"), file_format)
    assert row_multiset(
        read_files(spark, folder("out"), file_format, df.schema)
    ) == row_multiset(df)


def test_csv_write_rejects_single_column_null_row(table, folder):
    with pytest.raises(Exception, match="lone null"):
        write_files(table("name string", [("a",), (None,)]), folder("out"), "csv")


def test_write_files_appends_only_when_requested(spark, folder):
    write_files(spark.range(2), folder("out"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_files(spark.range(2), folder("out"))
    write_files(spark.range(1), folder("out"), append=True)
    assert row_multiset(read_files(spark, folder("out"))) == {(0,): 2, (1,): 1}


def test_text_lines_round_trip(spark, lines, folder):
    raw_lines = [
        "\ufeffmarked",
        "",
        " ",
        "a\tb ",
        '"',
        "\x00",
        " \u0085",
        "",
        "x" * 100_000,
    ]
    write_lines(lines(*raw_lines), folder("text"))
    assert row_multiset(read_lines(spark, folder("text"))) == row_multiset(
        zip(raw_lines)
    )


def test_parse_delimited_nulls_only_invalid_or_missing_fields(lines):
    lines_df = lines("a|1|2024-03-01|more", "|x|2024-03-01", "b|2")
    parsed_df = parse_delimited(
        lines_df, "name string, `size in kg` bigint, day date", "|"
    )
    assert parsed_df.select("record.*").columns == ["name", "size in kg", "day"]
    assert collect_rows(parsed_df.select("record.*")) == [
        ("a", 1, date(2024, 3, 1)),
        ("", None, date(2024, 3, 1)),
        ("b", 2, None),
    ]


@pytest.mark.parametrize("bad_line", ["b", "b x"])
def test_strict_parsing_validates_unselected_fields(lines, bad_line):
    def parse_names(*raw_lines):
        parsed_df = parse_delimited(
            lines(*raw_lines), "name string, age int", " ", strict=True
        )
        return parsed_df.select("record.name").collect()

    assert parse_names("a 1") == [("a",)]
    with pytest.raises(SparkRuntimeException, match=f"does not fit.*: {bad_line}"):
        parse_names("a 1", bad_line)


@pytest.mark.parametrize(
    "schema", ["age years", "tags array<int>", "int", "a int, a int"]
)
def test_parse_delimited_rejects_invalid_schemas(lines, schema):
    with pytest.raises(ValueError):
        parse_delimited(lines("1"), schema, " ")


def test_parse_json_lines_rejects_malformed_and_skips_blank_lines(lines):
    lines_df = lines(
        '{"a":1,"b":true}', '{"a":"1","b":false}', "[1]", '{"a":', "", " \t"
    )
    result = parse_json_lines(lines_df, a="bigint", b="boolean")
    assert collect_rows(result.accepted) == [(1, True), (None, False)]
    assert collect_rows(result.rejected) == [(2, "[1]"), (3, '{"a":')]


def test_json_double_field_accepts_integers(lines):
    lines_df = lines('{"a":1}', '{"a":1.5}', '{"a":"1"}')
    assert collect_rows(parse_json_lines(lines_df, a="double").accepted) == [
        (1.0,),
        (1.5,),
        (None,),
    ]


def test_field_types_are_inferred_from_all_values(lines):
    lines_df = lines(
        '{"n":1,"d":1,"m":1,"x":null,"r":"a","r":2}',
        '{"n":null,"d":0.5,"m":[]}',
        '{"z"',
    )
    assert row_multiset(infer_field_types(lines_df)) == row_multiset(
        [
            ("n", "bigint", 1),
            ("d", "double", 2),
            ("m", "string", 2),
            ("x", "string", 0),
            ("r", "bigint", 1),
        ]
    )


def test_folder_skips_hidden_entries_and_does_not_overwrite(spark, tmp_path):
    inbox = Folder(spark, str(tmp_path / "inbox"))
    assert inbox.names() == []
    for name in ("b", "_draft", "a"):
        inbox.add_marker(name)
    with pytest.raises(OSError, match="cannot move"):
        inbox.move_in(f"{inbox.path}/_draft", "a")
    assert inbox.names() == ["a", "b"]


def test_to_local_path_accepts_only_mounted_paths():
    assert to_local_path("file:/shared/a") == to_local_path("/shared/a") == "/shared/a"
    with pytest.raises(ValueError, match="mounted"):
        to_local_path("hdfs://namenode/shared")
