import pytest

from tallymill import cli
from tallymill.llm import commands, queries
from tallymill.llm.tokens.vocabulary import tokenizer_path
from tallymill.sources.datasets import dataset_path
from tests.helpers import row_multiset


@pytest.fixture
def run(spark):
    parser = cli.build_parser(cli.get_module_functions(commands))
    return lambda *args: cli.run(spark, parser.parse_args(args))


def test_cli_commands_convert_pages_to_token_files_end_to_end(
    spark, run, sample_dir, folder
):
    pages_path, docs_path, labels_path, benchmark_path = (
        dataset_path(sample_dir, name)
        for name in ("pages", "documents", "labels", "benchmark")
    )
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    run("extract-text", pages_path, "-o", folder("texts"))
    run("tag-language", folder("texts"), docs_path, "-o", folder("tagged"))
    run(
        "filter-quality", folder("tagged"), docs_path, labels_path, "-o", folder("good")
    )
    run("deduplicate", "exact", folder("good"), "-o", folder("unique"))
    run("decontaminate", folder("unique"), benchmark_path, "-o", folder("clean"))
    run("count-tokens", folder("clean"), tokenizer_file, "-o", folder("counted"))
    run(
        "write-tokens",
        folder("clean"),
        tokenizer_file,
        folder("tokens"),
        "--end-id",
        "50256",
    )
    run(
        "read-tokens",
        folder("tokens"),
        "--tokenizer",
        tokenizer_file,
        "-o",
        folder("decoded"),
    )

    counted_df, decoded_df = (
        spark.read.parquet(folder(name)) for name in ("counted", "decoded")
    )
    assert 20 < counted_df.filter("lang IS NOT NULL").count() < 50
    assert row_multiset(
        decoded_df.select("doc_id", "n_tokens", "text")
    ) == row_multiset(
        counted_df.selectExpr("doc_id", "n_tokens + 1", "text || '<|endoftext|>'")
    )
