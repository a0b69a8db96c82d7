import json
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import tallymill
from tallymill import cli
from tallymill.sources.database import database_from_config
from tests.helpers import utc_timestamp, row_multiset, collect_rows, write_text
from tests.odd_data import make_log_line


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(spark, cli.build_parser().parse_args(args))


@pytest.fixture
def stored(spark, folder):
    return lambda name: row_multiset(spark.read.parquet(folder(name)))


@pytest.mark.parametrize("command", cli.discover_job_functions("commands"))
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.replace("_", "-"), "--help"])
    assert "usage: tallymill" in capsys.readouterr().out


def test_writes_output_to_console_files_or_table(spark, run, folder, capsys):
    text_path = write_text(folder("text/a.txt"), "red fox", "red ")
    run("count-words", text_path)
    run("count-words", text_path, "-o", folder("orc"), "--format", "orc")
    run(
        "count-words",
        text_path,
        "-o",
        "counted_words",
        "--format",
        "table",
        "--keep-trailing",
    )

    assert "|red |2 " in capsys.readouterr().out
    assert dict(collect_rows(spark.read.orc(folder("orc")))) == {"red": 2, "fox": 1}
    assert dict(collect_rows(spark.table("counted_words"))) == {
        "red": 2,
        "fox": 1,
        "": 1,
    }


def test_word_commands(spark, run, folder, stored):
    text_path = write_text(folder("text/a.txt"), "red fox red")
    run("word-histogram", text_path, folder("counts"), "-o", folder("histogram"))
    run("append-word-counts", text_path, folder("counts"))
    run("export-word-counts", text_path, folder("export"))
    run("frequent-words", text_path, "-o", folder("frequent"), "--share", "0.6")

    assert stored("histogram") == row_multiset([(1, 1), (2, 1)])
    assert stored("counts") == {("red", 2): 2, ("fox", 1): 2}
    assert row_multiset(spark.read.text(folder("export"))) == row_multiset(
        [("red 2",), ("fox 1",)]
    )
    assert stored("frequent") == row_multiset([("red", 2)])


def test_log_reports(run, folder, stored):
    log_lines = (
        [make_log_line("1", site="a")] * 3
        + [make_log_line(ip, site="b") for ip in "12"]
        + ["short"]
    )
    log_path = write_text(folder("logs/1.log"), *log_lines)
    run("top-sites", log_path, "-o", folder("top"), "--by", "visitors", "--count", "1")
    run("visitor-changes", log_path, "-o", folder("changes"))
    run("group-addresses", log_path, "-o", folder("groups"))
    run("sample-visitors", log_path, "-o", folder("sample"), "--fraction", "1")
    run(
        "ingest-log",
        log_path,
        "log_from_command",
        folder("table"),
        "-o",
        folder("faults"),
    )

    assert stored("top") == row_multiset([(1, "b", 2)])
    assert ("b", date(2024, 3, 1), 0, 2, 0) in stored("changes")
    assert stored("groups") == row_multiset([("1", "1", 2), ("2", "1", 2)])
    assert stored("sample") == row_multiset(zip(log_lines[:-1]))
    assert stored("faults") == row_multiset([("wrong number of fields", 1)])


def test_traffic_tables(run, folder, stored):
    log_path = write_text(folder("logs/1.log"), make_log_line("1"))
    run("merge-log-delivery", log_path, folder("daily"), "first")
    run("follow-log", log_path, folder("hourly"), "--drain")
    write_text(folder("logs/2.log"), make_log_line("1"), make_log_line("2"))
    run("follow-log", log_path, folder("hourly"), "--drain")
    for period in ("daily", "hourly"):
        run("read-traffic", period, folder(period), "-o", folder(f"{period}-rows"))
    run("list-obsolete", folder("hourly"), "-o", folder("obsolete"))

    assert not stored("obsolete")
    assert stored("daily-rows") == row_multiset([(date(2024, 3, 1), "s", 1, 1)])
    assert stored("hourly-rows") == row_multiset(
        [(utc_timestamp(1709251200), "s", 3, 2)]
    )


def test_weather_commands(run, folder, stored):
    readings_path = write_text(
        folder("readings/a.txt"), "2019-6-1\t38", "2019-6-1\t40", "2021-6-2\t31"
    )
    run("hottest-days", readings_path, "-o", folder("hottest"), "--strict")
    run("forecast-temperature", readings_path, "2020-01-01", "-o", folder("forecast"))
    assert stored("hottest") == row_multiset([(2019, 6, 1, 40, 1), (2021, 6, 2, 31, 1)])
    assert list(stored("forecast")) == [(date(2021, 6, 2), 1, pytest.approx(39))]


def test_people_commands(run, folder, stored):
    text_path = write_text(folder("text/a.txt"), "Ada 36", "nobody")
    json_path = write_text(folder("json/a.json"), '{"name":"Ada"}', "17")
    run("load-people", "text", text_path, folder("from-text"))
    run("load-people", "json", json_path, folder("from-json"))
    run("parse-text", text_path, "name string, age double", "-o", folder("parsed"))
    run("infer-json-fields", json_path, "-o", folder("fields"))

    assert stored("from-text") == row_multiset(
        [
            ("Ada", 36, ("Ada", 36), None, "accepted"),
            (None, None, None, "nobody", "rejected"),
        ]
    )
    assert stored("from-json") == row_multiset(
        [("Ada", None, None, "accepted"), (None, None, "17", "rejected")]
    )
    assert stored("parsed") == row_multiset([("Ada", 36.0), ("nobody", None)])
    assert stored("fields") == row_multiset([("name", "string", 1)])


def test_table_commands(run, table, folder, stored):
    scores_path = folder("scores")
    ages_path = folder("ages")
    table("name string, class_id bigint, score int", [("a", 1, 95)] * 2).write.parquet(
        scores_path
    )
    table("name string, age int", [("b", 9)]).write.parquet(ages_path)
    run(
        "join-tables",
        ages_path,
        scores_path,
        "-o",
        folder("joined"),
        "--keys",
        "name",
        "--how",
        "left",
    )
    run("combine-tables", "intersect", scores_path, scores_path, "-o", folder("common"))
    run(
        "key-statistics",
        ages_path,
        "-o",
        folder("statistics"),
        "--keys",
        "name",
        "--value",
        "age",
    )
    run("grade-scores", scores_path, "-o", folder("graded"))
    run("total-scores", scores_path, "-o", folder("totals"))
    run("compact-files", scores_path, folder("compact"), "1")
    view_spec = f"ages=parquet:{ages_path}"
    run(
        "sql",
        "--views",
        view_spec,
        "--statements",
        "SELECT age FROM ages",
        "-o",
        folder("sql"),
    )

    assert stored("joined") == row_multiset([("b", 9, None, None)])
    assert stored("common") == row_multiset([("a", 1, 95)])
    assert stored("statistics") == row_multiset([("b", 1, 1, 9, 9, 9, 9)])
    assert stored("graded") == row_multiset(
        ("a", 1, 95, 1, row_no, "good") for row_no in (1, 2)
    )
    assert stored("totals") == row_multiset([(1, "a", 190)])
    assert stored("compact") == stored("scores")
    assert stored("sql") == row_multiset([(9,)])


def test_read_text_table_does_not_require_metastore(run, folder, stored):
    table_path = write_text(folder("people/part-0"), "Ada\x0129", "\\N\x0124")
    run("read-text-table", table_path, "name string, age int", "-o", folder("rows"))
    assert stored("rows") == row_multiset([("Ada", 29), (None, 24)])


def test_database_commands(spark, run, table, tmp_path):
    database = database_from_config(spark)
    database.create_table(
        table("id bigint, name string, age int", [(1, "a", 9)]), "pupils"
    )
    database.create_table(table("id bigint, score int", [(1, 70), (2, 80)]), "marks")
    properties_path = tmp_path / "properties.json"
    properties_path.write_text(json.dumps({"fetchsize": "10"}))

    run("join-users-and-scores", database.url, "pupils", "marks", "report")
    run(
        "copy-table",
        database.url,
        "report",
        "backup",
        "--properties-file",
        str(properties_path),
    )

    assert collect_rows(database.read(spark, "backup")) == [(1, "a", 9, 70)]


def test_line_stream_commands(run, folder, stored):
    input_path = write_text(folder("inbox/1.txt"), "k 1", "k")
    run(
        "parse-lines",
        input_path,
        folder("checkpoint"),
        "--folder",
        folder("parsed"),
        "--drain",
    )
    run("parse-lines", input_path, folder("console-checkpoint"), "--drain")
    run("count-lines", "tumbling", input_path, folder("store"), "--drain")
    run("read-line-counts", "tumbling", folder("store"), "-o", folder("counts"))
    assert {row[1:] for row in stored("parsed")} == {("k", "1"), ("k", None)}
    assert [row[1:] for row in stored("counts")] == [("k", 2)]


def test_topic_commands(run, table, folder, stored):
    schema = "item string, amount int"
    broker = folder("broker")
    table(schema, [("k", -1)] * 2).coalesce(1).write.parquet(folder("rows"))
    consumer_args = ["--topics", "t", "--drain"]
    run("publish", folder("rows"), schema, broker, "t", folder("publisher"), "--drain")
    run(
        "decode-records",
        broker,
        folder("consumer"),
        "--folder",
        folder("decoded"),
        *consumer_args,
    )
    run("consume", "counts", broker, folder("store"), *consumer_args)
    run("read-consumed", "counts", folder("store"), "-o", folder("counts"))
    run("consume", "counts", broker, folder("tail"), "--seek", "0=1", *consumer_args)
    run("read-consumed", "counts", folder("tail"), "-o", folder("tail-counts"))
    run("take-in-backlog", "offsets", broker, folder("audit"), "1")
    run("read-consumed", "offsets", folder("audit"), "-o", folder("batches"))
    assert [row[:3] for row in stored("decoded")] == [("k", "-1", "t")] * 2
    assert stored("counts") == row_multiset([("k", "-1", 2)])
    assert stored("tail-counts") == row_multiset([("k", "-1", 1)])
    assert stored("batches") == row_multiset(
        [(0, "t", 0, 0, 1, 1), (1, "t", 0, 1, 2, 1)]
    )


def test_visit_commands(run, folder, stored):
    events = [("1", "0", "Open"), ("1", "60001", "Buy"), ("2", "5", "Buy")]
    log_lines = (
        f"{ip}\tr\t2024-03-01\t{timestamp_ms}\t7\ts\t{action}"
        for ip, timestamp_ms, action in events
    )
    log_path = write_text(folder("log/1.txt"), *log_lines)
    run("cut-visits", log_path, "--gap-minutes", "1", "-o", folder("visits"))
    run("funnel", log_path, "--actions", "Open", "Buy", "-o", folder("funnel"))
    assert len(stored("visits")) == 3
    assert stored("funnel") == row_multiset([("s", 1, "Open", 1), ("s", 2, "Buy", 1)])


def test_named_queries_run_against_data_directory(run, odd_dir, folder, stored):
    run("query", "score_band_counts", odd_dir, "-o", folder("bands"))
    assert len(stored("bands")) == 3
    with pytest.raises(SystemExit, match="unknown query"):
        run("query", "no_such_query", odd_dir)


def test_hive_text_table_persists_across_processes(tmp_path):
    """Use subprocesses because Hive support can only be enabled at SparkSession startup."""

    def run_python(code):
        root = str(Path(tallymill.__file__).parents[1])
        command = [
            sys.executable,
            "-c",
            f"import sys; sys.path.insert(0, {root!r})\n{code}",
        ]
        return subprocess.run(
            command,
            cwd=tmp_path,
            capture_output=True,
            text=True,
            check=True,
            timeout=300,
        ).stdout

    run_python(
        "from tallymill.jobs.storage.transfers import save_as_text_table\n"
        "from tallymill.session import build_session\n"
        "spark = build_session(master='local[1]', hive=True)\n"
        "rows = spark.sql(\"SELECT 'Ada' AS name, int(NULL) AS age\")\n"
        "save_as_text_table(rows, 'people', 'rejected')"
    )
    catalog_output = run_python(
        "from tallymill.cli import main\nmain(['--master', 'local[1]', '--hive', 'list-catalog'])"
    )

    (part_file,) = (tmp_path / "spark-warehouse" / "people").glob("part-*")
    assert part_file.read_text() == "Ada\x01\\N\n"
    assert "name string, age int" in catalog_output
