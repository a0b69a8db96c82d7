"""Line-level document quality scoring with a linear-chain conditional random field.

Each non-blank line is classified as good or bad, using language-independent statistics of the line
itself and of the previous and next lines. A document's score is the mean probability that its
lines are good, weighted by line length in bytes.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
)
from tallymill.llm.corpus import bounded_sample
from tallymill.llm.models import crf
from tallymill.llm.tasks import map_text_batches
from tallymill.plans.reuse import with_columns_evaluated_once

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 2000
MAX_TRAINING_LINES = 200

_BYTE_CLASSES = {
    "space": string.whitespace,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".,",
    "mark": "!?",
    "quote": "\"'()-:;",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
_COUNT_FIELDS = [
    "bytes",
    "words",
    "distinct_words",
    "distinct_pairs",
    "repeat",
    "ended",
    *_BYTE_CLASSES,
]
# Log-odds evidence of a document's label, distributed over its lines in proportion to length.
_LABEL_LOG_ODDS = 30.0
_PRIOR_STRENGTH = 0.02


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> crf.Weights:
    """Fit on document-level `labels` (`doc_id`, `quality`), where 1 is good and 0 is bad.

    Samples up to `max_documents` texts of at most `max_lines` lines and collects only their
    per-line counts to the driver. Null and unmatched labels are ignored, and duplicates count
    once. With no labels, the model gives every line a probability of 0.5.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = bounded_sample(
        valid_labels.select("doc_id", "quality"), max_documents
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = (
        with_columns_evaluated_once(
            labelled,
            counts=map_text_batches(_line_counts_as_lists, "text", "array<int>"),
        )
        .select("quality", "counts")
        .filter(F.array_size("counts") <= max_lines * len(_COUNT_FIELDS))
        .distinct()
        .orderBy(F.xxhash64("counts"), "quality")
        .limit(max_documents)
        .toArrow()
    )
    count_lists = sample["counts"].combine_chunks()
    counts = count_lists.flatten().to_numpy().reshape(-1, len(_COUNT_FIELDS))
    offsets = list_offsets(count_lists) // len(_COUNT_FIELDS)

    sign = 2.0 * sample["quality"].to_numpy()[offsets_to_row_indices(offsets)] - 1
    evidence = sign * _LABEL_LOG_ODDS * _line_length_weights(counts, offsets)
    features = _build_features(counts, offsets)
    prior = crf.Weights(np.zeros(features.shape[1]), np.zeros((1, 2, 2)))
    return crf.fit(crf.Chains(offsets), features, evidence, prior, _PRIOR_STRENGTH)


def quality_score(text: Column | str, model: crf.Weights) -> Column:
    """Score the quality of a full text from 0 to 1. A null or blank text scores 0."""
    return map_text_batches(partial(_score_texts, model=model), text, "double")


def line_quality(text: Column | str, model: crf.Weights) -> Column:
    """Return the probability that each non-blank line of a text is good."""
    return map_text_batches(partial(_score_lines, model=model), text, "array<double>")


def drop_low_quality(
    docs: DataFrame, model: crf.Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores at least `threshold`, leaving all columns unchanged."""
    return docs.filter(quality_score("text", model) >= threshold)


def _score_texts(texts: pa.Array, model: crf.Weights) -> pa.Array:
    counts, offsets = _line_counts(texts)
    line_probs = crf.marginals(
        crf.Chains(offsets), _build_features(counts, offsets), model
    )
    weighted_probs = line_probs * _line_length_weights(counts, offsets)
    return pa.array(
        np.bincount(offsets_to_row_indices(offsets), weighted_probs, len(texts)).clip(
            0.0, 1.0
        )
    )


def _score_lines(texts: pa.Array, model: crf.Weights) -> pa.Array:
    counts, offsets = _line_counts(texts)
    return to_lists(
        crf.marginals(crf.Chains(offsets), _build_features(counts, offsets), model),
        offsets,
    )


def _line_counts_as_lists(texts: pa.Array) -> pa.Array:
    counts, offsets = _line_counts(texts)
    return to_lists(counts.ravel().astype(np.int32), offsets * len(_COUNT_FIELDS))


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `_COUNT_FIELDS` per non-blank line, and the row offset of each text."""
    lines, rows, offsets = [], [], [0]
    for text in texts.to_pylist():
        seen = set()
        for line in text.splitlines():
            if words := line.split():
                distinct_words = len(set(words))
                distinct_bigrams = len(set(zip(words, words[1:])))
                ends_sentence = words[-1].endswith((b".", b"!", b"?"))
                rows.append(
                    (
                        len(line),
                        len(words),
                        distinct_words,
                        distinct_bigrams,
                        line in seen,
                        ends_sentence,
                    )
                )
                lines.append(line)
                seen.add(line)
        offsets.append(len(lines))
    line_stats = np.array(rows, np.int64).reshape(
        -1, len(_COUNT_FIELDS) - len(_BYTE_CLASSES)
    )

    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), start=1):
        byte_to_class[list(chars.encode())] = class_id
    bin_indices = np.repeat(np.arange(len(lines)) * num_classes, line_stats[:, 0])
    bin_indices += np.frombuffer(
        b"".join(lines).translate(byte_to_class.tobytes()), np.uint8
    )
    class_counts = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    return np.hstack([line_stats, class_counts[:, 1:]]), np.array(offsets)


def _build_features(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias with current, previous and next line features, edge-padding each document."""
    (
        num_bytes,
        num_words,
        distinct_words,
        distinct_bigrams,
        is_duplicate,
        ends_sentence,
        *class_counts,
    ) = counts.T
    ratios = [
        *(count / num_bytes for count in class_counts),
        1 - distinct_words / num_words,
        1 - (distinct_bigrams + 1) / num_words,
    ]
    # Down-weight the ratios of lines with few words, as they are unreliable.
    confidence = num_words / (num_words + 3)
    features = np.column_stack(
        [
            confidence,
            np.log(num_bytes) / 8,
            is_duplicate,
            ends_sentence,
            *(np.sqrt(ratios) * confidence),
        ]
    )
    line_idx = np.arange(len(counts))
    doc_idx = offsets_to_row_indices(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[doc_idx])
    next_idx = np.minimum(line_idx + 1, offsets[doc_idx + 1] - 1)
    return np.column_stack(
        [np.ones(len(counts)), features, features[prev_idx], features[next_idx]]
    )


def _line_length_weights(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        counts[:, 0]
        / np.diff(lengths_to_offsets(counts[:, 0])[offsets])[
            offsets_to_row_indices(offsets)
        ]
    )
