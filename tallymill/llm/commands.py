"""CLI commands for Parquet document tables with at least `doc_id` and `text` columns."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.dedup import decontamination
from tallymill.llm.dedup.exact import drop_duplicates
from tallymill.llm.dedup.lines import remove_repeated_lines
from tallymill.llm.dedup.simhash import drop_near_duplicates
from tallymill.llm.models import quality
from tallymill.llm.models.language import fit_languages, with_language
from tallymill.llm.models.main_text import (
    fit_main_text,
    label_by_markup,
    labels_from_text,
    extract_main_text,
)
from tallymill.llm.tokens.bpe import BytePairTokenizer
from tallymill.llm.tokens.counting import token_count
from tallymill.llm.tokens.token_files import read_token_files, write_token_files
from tallymill.sources.files import read_files


def extract_text(
    spark: SparkSession, source: str, examples: str | None = None
) -> DataFrame:
    """Extract the main text of web pages (page_id, html) into documents.

    --examples is a table of pages (html, text) with ground-truth main text. Without it, the model
    is trained on the input pages whose markup identifies the article content.
    """
    pages = read_files(spark, source)
    if examples is None:
        train_df = label_by_markup(pages)
    else:
        labels = labels_from_text("html", "text")
        train_df = read_files(spark, examples).withColumn("block_labels", labels)
    columns = {
        "doc_id": F.col("page_id"),
        "text": extract_main_text("html", fit_main_text(train_df)),
    }
    return pages.withColumns(columns).drop("page_id", "html")


def tag_language(spark: SparkSession, source: str, examples: str) -> DataFrame:
    """Set each document's lang using a model trained on a table of examples (text, lang)."""
    model = fit_languages(read_files(spark, examples))
    tagged_df = with_language(read_files(spark, source), model, "lang")
    return tagged_df.withColumn("lang", F.col("lang")["lang"])


def filter_quality(
    spark: SparkSession,
    source: str,
    examples: str,
    labels: str,
    threshold: float = quality.THRESHOLD,
) -> DataFrame:
    """Drop low-quality documents using a model trained on examples and labels (doc_id, quality)."""
    model = quality.fit_quality(read_files(spark, examples), read_files(spark, labels))
    return quality.drop_low_quality(read_files(spark, source), model, threshold)


def deduplicate(
    spark: SparkSession, repeats: Literal["exact", "near", "lines"], source: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates or repeated sequences of lines."""
    methods = {
        "exact": drop_duplicates,
        "near": drop_near_duplicates,
        "lines": remove_repeated_lines,
    }
    return methods[repeats](read_files(spark, source))


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    words: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that share --words consecutive words with a benchmark item (item_id, text)."""
    docs = read_files(spark, source)
    benchmark_df = read_files(spark, benchmark)
    return decontamination.drop_contaminated(docs, benchmark_df, window_words=words)


def list_leaks(
    spark: SparkSession,
    source: str,
    benchmark: str,
    words: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Report each leaked benchmark item's longest match in the documents and its location."""
    docs = read_files(spark, source)
    benchmark_df = read_files(spark, benchmark)
    contamination_df = decontamination.find_contamination(
        docs, benchmark_df, window_words=words
    )
    return decontamination.find_longest_matches(contamination_df)


def count_tokens(spark: SparkSession, source: str, tokenizer: str) -> DataFrame:
    """Add n_tokens to each document using a tokenizer loaded from a JSON file."""
    return read_files(spark, source).withColumn(
        "n_tokens", token_count(spark, "text", tokenizer)
    )


def write_tokens(
    spark: SparkSession, source: str, tokenizer: str, folder: str, *, end_id: int
) -> None:
    """Write each document's token IDs, followed by an end-of-document ID, to a new directory."""
    write_token_files(read_files(spark, source), folder, tokenizer, end_id)


def read_tokens(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Read the documents that write-tokens wrote; with --tokenizer, decode them too."""
    tokens_df = read_token_files(spark, folder)
    if tokenizer is None:
        return tokens_df
    return tokens_df.withColumn(
        "text", BytePairTokenizer(spark, tokenizer).decode("token_ids")
    )
