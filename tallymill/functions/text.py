"""Split lines of text into words and fields. Quotes are always treated as ordinary characters."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(line: Column, separator: str) -> Column:
    """Split `line` on a literal separator, keeping empty fields."""
    escaped_separator = re.sub(r"[.$|()\[{^?*+\\]", r"\\\g<0>", separator)
    return F.split(line, escaped_separator)


def field(line: Column, index: int, separator: str) -> Column:
    """Return the field at zero-based `index`, or null if the line has too few fields.

    Cheaper than `fields` when only one or two fields are needed.
    """
    if index == 0:
        return F.substring_index(line, separator, 1)
    has_field = F.octet_length(
        F.substring_index(line, separator, index)
    ) < F.octet_length(line)
    prefix = F.substring_index(line, separator, index + 1)
    return F.when(has_field, F.substring_index(prefix, separator, -1))


def words(line: Column, keep_trailing: bool = False) -> Column:
    """Split `line` on single spaces; leading and consecutive spaces produce empty words.

    Trailing empty words are dropped unless `keep_trailing` is set. When they are dropped, a line
    of only spaces has no words. An empty line always produces one empty word.
    """
    if keep_trailing:
        return fields(line, " ")
    trimmed = F.rtrim(line)
    only_spaces = line.startswith(" ") & (trimmed == "")
    return F.when(only_spaces, F.array()).otherwise(fields(trimmed, " "))
