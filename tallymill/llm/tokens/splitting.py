"""Pre-tokenization: split text into the words within which BPE merges apply."""

import re
import unicodedata
from collections.abc import Iterable

from tokenizers import Regex, normalizers

# Character classes, each represented by an ASCII member that does not appear in any contraction.
LETTER, NUMBER, SPACE, OTHER = "x", "0", "\t", "!"
# Surrogates never occur in valid text, so this is a safe end-of-word and end-of-text sentinel.
BREAK = "\ud800"

_CONTRACTIONS = "'s", "'t", "'re", "'ve", "'m", "'ll", "'d"
_LOSSLESS_WORDS = r" ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+"
_NORMALIZED_WORDS = r"[A-Za-z]+|\d|[^\sA-Za-z\d]+"

SplitState = tuple[str | None, str]


class _CharClassMap(dict):
    """Maps code points to classes using the `tokenizers` Unicode tables. ASCII maps to itself."""

    def __init__(self):
        patterns = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
        self._erasers = {
            char_class: normalizers.Replace(Regex(p), "")
            for char_class, p in patterns.items()
        }
        super().__init__({code: chr(code) for code in range(128)})

    def __missing__(self, code: int) -> str:
        matches = (
            char_class
            for char_class, normalizer in self._erasers.items()
            if not normalizer.normalize_str(chr(code))
        )
        return self.setdefault(code, next(matches, OTHER))


class Splitter:
    """Splits text into contractions and runs of letters, numbers, whitespace or other characters.

    Without `folding`, splitting is lossless and words keep their leading space. With `folding`,
    text is NFC-normalized and lowercased, whitespace is dropped and each digit is a separate word.
    """

    def __init__(self, special_tokens: Iterable[str], folding: bool):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pattern = "|".join(
            [*_CONTRACTIONS, _NORMALIZED_WORDS if folding else _LOSSLESS_WORDS]
        )
        self._word = re.compile(pattern, re.ASCII)
        self._stand_ins = _CharClassMap()
        self._folding = folding

    def segments(self, text: str) -> list[str]:
        """Split into alternating plain text and special tokens, with plain text first and last."""
        parts = self._special.split(text)
        if self._folding and not unicodedata.is_normalized("NFC", text):
            parts[::2] = map(normalizers.NFC().normalize_str, parts[::2])
        return parts

    def words(self, segment: str) -> list[str]:
        """Split a plain text segment into words."""
        text = self._folded(segment)
        if text.isascii():
            return self._word.findall(text)
        matches = self._word.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]

    def step(self, state: SplitState, character: str) -> tuple[SplitState, str]:
        """Advance the transducer form of `words` by one character.

        Returns the next state and the output, with `BREAK` after each word. A state holds the
        current word's character class and up to two buffered characters not yet assigned to a
        word. The initial state is (None, ""), and the input must end with `BREAK`.
        """
        word_class, pending = state
        pending += character if character == BREAK else self._folded(character)
        output = ""
        while pending:
            char_class = self._kind(pending[0])
            next_class = self._kind(pending[1:2])
            if char_class == SPACE and not self._folding and len(pending) == 1:
                break
            is_leading_space = char_class == SPACE and next_class in (
                LETTER,
                NUMBER,
                OTHER,
            )
            consumed = pending[0]
            if word_class and (
                char_class != word_class
                or is_leading_space
                or (self._folding and char_class == NUMBER)
            ):
                word_class, output = None, output + BREAK
            if word_class:
                output += consumed
            elif pending.startswith(_CONTRACTIONS):
                consumed = next(filter(pending.startswith, _CONTRACTIONS))
                output += consumed + BREAK
            elif any(contraction.startswith(pending) for contraction in _CONTRACTIONS):
                break
            elif char_class and not (self._folding and char_class == SPACE):
                word_class = (
                    next_class if is_leading_space and consumed == " " else char_class
                )
                output += consumed
                if word_class != char_class:
                    # Text after a leading space is never parsed as a contraction.
                    consumed = pending[:2]
                    output = output + pending[1]
            pending = pending[len(consumed) :]
        return (word_class, pending), output

    def _folded(self, text: str) -> str:
        if not self._folding:
            return text
        return (
            text.lower()
            if text.isascii()
            else normalizers.Lowercase().normalize_str(text)
        )

    def _kind(self, character: str) -> str | None:
        if character in ("", BREAK):
            return None
        ascii_char = self._stand_ins[ord(character)].encode()
        if ascii_char.isalnum():
            return LETTER if ascii_char.isalpha() else NUMBER
        return SPACE if ascii_char.isspace() else OTHER
