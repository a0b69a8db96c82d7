"""Queries that run each operator on a corpus directory's full tables with production settings."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.corpus import held_out, load
from tallymill.llm.dedup.decontamination import find_contamination
from tallymill.llm.dedup.exact import mark_duplicates
from tallymill.llm.dedup.lines import remove_repeated_lines
from tallymill.llm.dedup.simhash import group_near_duplicates
from tallymill.llm.models import crf, quality
from tallymill.llm.models.language import fit_languages, with_language
from tallymill.llm.models.main_text import (
    fit_main_text,
    label_by_markup,
    extract_main_text,
)
from tallymill.llm.tasks import to_utf8_bytes
from tallymill.llm.tokens.bpe import BytePairTokenizer
from tallymill.llm.tokens.counting import token_count
from tallymill.llm.tokens.token_files import read_token_files, write_token_files
from tallymill.llm.tokens.vocabulary import tokenizer_path
from tallymill.plans.reuse import with_columns_evaluated_once, saved, scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, using a model trained without held-out labels."""
    score = quality.quality_score("text", quality_model(spark, data_dir)).alias("score")
    docs = load(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the copy to keep."""
    digest = F.sha2(to_utf8_bytes("text"), 256).alias("text_sha256")
    marked = mark_duplicates(
        load(spark, data_dir, "documents").select("doc_id", "text", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    digests_udf = F.arrow_udf(
        _compute_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    docs = load(spark, data_dir, "documents")
    digests = docs.select(
        "doc_id", digests_udf(tokenizer.round_trip("text")).alias("digests")
    )
    return digests.select("doc_id", "digests.*")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using a model trained on pages with semantic markup."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    model = fit_main_text(saved(label_by_markup(pages), "labelled-pages"))
    extracted = with_columns_evaluated_once(
        pages, text=extract_main_text("html", model)
    )
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = load(spark, data_dir, "documents").select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        token_count(spark, "text", tokenizer_path(WORD_TOKENIZER)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained on all but the held-out documents."""
    docs = load(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out()))
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    predictions = with_language(texts, model, "found")
    predicted_lang = F.col("found.lang").alias("lang_pred")
    return predictions.select("doc_id", "held_out", predicted_lang, "found.score")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    docs = load(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "token-files")
    write_token_files(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    cleaned = remove_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def quality_model(spark: SparkSession, data_dir: str) -> crf.Weights:
    """Fit the quality model for a corpus directory, excluding the held-out labels."""
    labels = load(spark, data_dir, "labels").filter(~held_out())
    return quality.fit_quality(load(spark, data_dir, "documents"), labels)


def _compute_digests(round_trips: pa.Array) -> pa.Array:
    token_ids, decoded = round_trips.flatten()
    id_buffers = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
    fields = {
        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in id_buffers],
        "decoded_sha256": [
            hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded
        ],
    }
    return pa.record_batch(fields).to_struct_array()
