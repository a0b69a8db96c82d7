"""Small edge-case datasets for tests. All rows, including the malformed ones, are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.datasets import SCHEMAS, dataset_path
from tests.helpers import utc_timestamp

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
LONG_MAX = 2**63 - 1

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
NEAR_DUPLICATE_STRINGS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f33f",
]
EDGE_CASE_NAMES = [
    *NEAR_DUPLICATE_STRINGS,
    *[
        "NULL",
        "null",
        "\\N",
        " \\N",
        "\\",
        "#a",
        '"',
        '""',
        '"a" b',
        "a,b",
        "a\tb",
        " ",
    ],
    *["a\nb", "a\r\nb", "\r", "\n", "a\x01b", "\x00a", "\ufeffa", "x" * 40_000, None],
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "+3",
    "003",
    "-7",
    "2147483647",
    "2147483648",
    "-2147483648",
    "1.0",
]
EDGE_CASE_NUMBERS += [
    "1e1",
    "",
    "-",
    "x",
    "3x",
    "\u0663",
    "3\u2028",
    "3\u0085",
    "0x3",
    "9" * 30,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_log_line(
    ip="ip", region="r", day="2024-03-01", time="1709251200000", user="1", site="s"
):
    return "\t".join([ip, region, day, time, user, site, "open"])


def write_edge_case_data(data_dir: Path) -> str:
    for name, rows in _tables().items():
        write_dataset(data_dir, name, rows)
    return str(data_dir)


def write_dataset(data_dir: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), dataset_path(data_dir, name))


def _numbered(lines: list[str]) -> list[tuple]:
    return [(index * 7 - 20, line) for index, line in enumerate(lines)]


def _make_access_log() -> list[str]:
    days = [
        "2024-02-28",
        "2024-02-29",
        "2024-03-02",
        "2024-02-30",
        "2024-3-1",
        "0000-01-01",
        "",
    ]
    days += ["0001-01-01", "1582-10-10", "9999-12-31", "2024-03-01 ", "2024-03-01T00"]
    return [
        *(
            make_log_line(ip=ip, site=site)
            for ip in NEAR_DUPLICATE_STRINGS[:5]
            for site in NEAR_DUPLICATE_STRINGS
        ),
        *(
            make_log_line(ip=f"10.0.0.{n}", user=str(n // 2), region="")
            for n in range(30)
        ),
        *(make_log_line(day=day, ip=ip) for day in days for ip in ("ip", day)),
        *(
            make_log_line(time=number)
            for number in [*EDGE_CASE_NUMBERS, "9" * 13, "9" * 14]
        ),
        *(
            make_log_line(user=number)
            for number in [*EDGE_CASE_NUMBERS, str(LONG_MAX), str(LONG_MAX + 1)]
        ),
        *[
            "",
            "ip",
            "\t" * 4,
            "\t" * 5,
            "\t" * 6,
            make_log_line() + "\tmore",
            make_log_line(region='"r'),
        ],
        *[make_log_line()] * 3,
    ]


def _make_temperature_lines() -> list[str]:
    dates = [
        "2020-1-1",
        "2020-01-01",
        "2020-2-29",
        "2021-2-29",
        "2020-13-1",
        "2020/1/1",
        "20-1-1",
    ]
    dates += [
        "2020-1-0",
        " 2020-1-1",
        "2020-1",
        "0000-1-1",
        "0001-1-1",
        "9999-12-31",
        "2020-001-1",
    ]
    return [
        *(f"{date}\t{degrees}" for date in dates for degrees in (-5, -5, -9)),
        *(
            f"2019-6-{day}\t{number}"
            for day, number in enumerate(EDGE_CASE_NUMBERS, start=2)
        ),
        *[
            "2020-1-2\t0",
            "2020-1-4\t-1",
            "2020-1-3\t-1\tmore",
            "2020-1-5\t 9",
            "2020-1-6 9",
        ],
        *["", "date\ttemp", "2020-1-7"],
    ]


def _make_person_json() -> list[str]:
    ages = [
        "7",
        "-0",
        '"7"',
        "7.0",
        "7e0",
        "null",
        "true",
        "[7]",
        str(LONG_MAX),
        str(LONG_MAX + 1),
    ]
    return [
        *(f'{{"name":"a","age":{age}}}' for age in ages),
        *[
            '{"name":7}',
            '{"name":{"name":"b"}}',
            '{"Name":"b"}',
            '{"name":""}',
            "{}",
            ' {"":1}\t',
        ],
        *['{"name":"a","name":"b","age":1,"age":null}', r'{"name":"é\n\"~\\"}'],
        *[
            '{"tags":[1],"flag":false,"none":null,"size":1}',
            '{"size":1.5,"inner":{"x":1,"x":2}}',
        ],
        *[
            '{"name":"a"} x',
            '{"name":"a"}{"name":"b"}',
            '{"name":"a"},{}',
            '[{"name":"a"}]',
        ],
        *[
            '{"name":"a"',
            "{'name':'a'}",
            '{name:"a"}',
            '{"age":07}',
            "7",
            "null",
            '"a"',
            "",
            " \t",
        ],
    ]


def _make_pairs(keys: list, values: list) -> list[tuple]:
    return [
        (key, value)
        for count, key in enumerate(keys, start=1)
        for value in values[:count]
    ]


def _make_socket_lines() -> list[tuple]:
    texts = [
        f"k {number}" for number in [*EDGE_CASE_NUMBERS, *range(18), INT_MAX, INT_MAX]
    ]
    texts += [
        *NEAR_DUPLICATE_STRINGS,
        "   ",
        " 3",
        "k  3",
        "k 3 more",
        "k\t3",
        "z 3",
        "z -3",
    ]
    seconds = [100, 100.999999, 101, 104.999999, 105, 105.5, -0.5, 3600, 100, -0.25]
    return [
        (n * 3, utc_timestamp(seconds[n % len(seconds)]), text)
        for n, text in enumerate(texts * 2)
    ]


def _make_topic_records() -> list[tuple]:
    topics = ["item_actions"] * 4 + [
        "item_actions_retry",
        "audit_item_actions",
        "Item_actions",
    ]
    keys = [b"k", b"k", None, b"", "é".encode()]
    values = [b"x", None, b"", b"y", None, "\U0001f33f".encode()]
    offsets = [*range(18, 22), *range(23, 70), *range(2**32 - 3, 2**32 + 3)]
    records = [
        (
            keys[n % 5],
            values[n % 6],
            topics[n % 7],
            partition,
            offset,
            utc_timestamp(n * 37 % 11 * 1000.25),
        )
        for n, offset in enumerate(offsets)
        for partition in range(1 + n % 3)
    ]
    return [
        *records,
        *records[::4],
        (b"k", b"x", "two\u2028lines", 0, 5, utc_timestamp(0)),
    ]


def _tables() -> dict[str, list[tuple]]:
    amounts = [None, -3, -4, 5, 5, INT_MAX, INT_MAX, INT_MIN, 0, 3, 4]
    scores = [None, 90, 90, 80, 100, 101, 89, 79, -1, INT_MAX, INT_MAX]
    ids = [-LONG_MAX, LONG_MAX, *range(len(EDGE_CASE_NAMES))]
    return {
        "access_log": _numbered(_make_access_log()),
        "text_lines": _numbered(
            [
                *NEAR_DUPLICATE_STRINGS * 2,
                "   ",
                "a  b  ",
                " a\tb\u00a0c, a",
                "b " * 500,
            ]
        ),
        "temperature_lines": _numbered(_make_temperature_lines()),
        "person_lines": _numbered(
            [
                *(f"a {n} {n}" for n in EDGE_CASE_NUMBERS),
                *NEAR_DUPLICATE_STRINGS,
                " 3",
                '"a b" 3',
                "a\t3",
                "a 1 2 3",
            ]
        ),
        "person_json": _numbered(_make_person_json()),
        "db_users": [
            (ids[n], name, scores[n % 11]) for n, name in enumerate(EDGE_CASE_NAMES)
        ],
        "db_scores": _make_pairs([None, 999, *ids], scores),
        "class_scores": [
            (name, class_id, score)
            for class_id in (1, 2, None)
            for name, score in _make_pairs([*NEAR_DUPLICATE_STRINGS, None, "a"], scores)
        ]
        + [("only null", 3, None)],
        "left_pairs": _make_pairs(
            ["only null", *NEAR_DUPLICATE_STRINGS, None], amounts
        ),
        "right_pairs": _make_pairs(
            [*reversed(NEAR_DUPLICATE_STRINGS[2:]), None, "right only"], amounts
        ),
        "socket_lines": _make_socket_lines(),
        "topic_records": _make_topic_records(),
    }
