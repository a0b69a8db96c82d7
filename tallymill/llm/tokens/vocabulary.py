"""Load byte-pair encoding (BPE) tokenizers from the `tokenizers` library's JSON files."""

import json
import os
from pathlib import Path
from typing import NamedTuple

from tallymill.llm.tokens.splitting import Splitter

# This byte never occurs in UTF-8, so it can serve as the end-of-word marker in token labels.
WORD_END = b"\xff"
# Tokenizer files are broadcast to the executors, so their size must be capped.
MAX_FILE_BYTES = 64 << 20
# Text may be split before these characters into chunks that are encoded separately.
PIECE_STARTS = ' \t\n\r.,;:!?"#$%&*()'

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_NORMALIZED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": _NORMALIZED_WORDS},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
# The two (normalizer, pre-tokenizer) configurations that `Splitter` supports.
_LOSSLESS_PIPELINE = None, {**_BYTE_LEVEL, "use_regex": True}
_NORMALIZING_PIPELINE = (
    {"type": "Sequence", "normalizers": _NORMALIZER_STEPS},
    {"type": "Sequence", "pretokenizers": _PRE_TOKENIZER_STEPS},
)
_MODEL_OPTIONS = "dropout", "continuing_subword_prefix", "ignore_merges"
_ADDED_TOKEN_OPTIONS = "single_word", "lstrip", "rstrip", "normalized"


class Vocabulary(NamedTuple):
    """Token bytes by id, merges as (left, right, merged) ids in rank order, and the splitter."""

    labels: list[bytes]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]
    word_end: bytes
    splitter: Splitter


def tokenizer_path(filename: str) -> str:
    """Return the path to a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_definition(path: str) -> str:
    """Read a tokenizer file as text. The file only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has over {MAX_FILE_BYTES} bytes, too many for a tokenizer"
        )
    return Path(path).read_text(encoding="utf-8")


def parse_vocabulary(definition: str) -> Vocabulary:
    """Parse a byte-level BPE tokenizer definition, raising ValueError for unsupported options."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    pipeline = config["normalizer"], config["pre_tokenizer"]
    if model["type"] != "BPE" or pipeline not in (
        _LOSSLESS_PIPELINE,
        _NORMALIZING_PIPELINE,
    ):
        raise ValueError(
            "only byte-level BPE with one of the two usual word patterns is supported"
        )
    unsupported = [opt for opt in _MODEL_OPTIONS if model.get(opt)]
    unsupported += [
        opt for opt in _ADDED_TOKEN_OPTIONS if any(token[opt] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")

    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    if set(PIECE_STARTS) & set("".join(special_ids)):
        raise ValueError(
            f"added tokens must have none of the characters {PIECE_STARTS!r}"
        )
    labels = [b""] * (max([*ids.values(), *special_ids.values()]) + 1)
    for byte, char in enumerate(bytes_to_unicode()):
        labels[ids[char]] = bytes([byte])
        if suffix:
            labels[ids[char + suffix]] = bytes([byte]) + WORD_END
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    for left, right, merged in merges:
        if labels[merged] or not (labels[left] and labels[right]):
            raise ValueError("each merge must make a new token from two earlier ones")
        labels[merged] = labels[left] + labels[right]
    for content, token_id in special_ids.items():
        labels[token_id] = content.encode()
    splitter = Splitter(special_ids, folding=pipeline == _NORMALIZING_PIPELINE)
    return Vocabulary(
        labels, merges, special_ids, WORD_END if suffix else b"", splitter
    )


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]
