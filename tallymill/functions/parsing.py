"""Strict casts from text: values that do not match the target type's format become null.

Spark's built-in casts are more lenient (they trim whitespace and complete partial dates), which
would let malformed fields pass as valid data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# The calendar has no year 0, although Spark's cast accepts one.
PADDED_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
UNPADDED_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

TYPE_PATTERNS = {
    "tinyint": INTEGER_PATTERN,
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": "true|false",
    "date": PADDED_DATE_PATTERN,
}


def parse(text: Column, type_name: str, pattern: str | None = None) -> Column:
    """Cast `text` to `type_name`, returning null if it is malformed or out of range.

    `pattern` overrides the regular expression that the entire text must match.
    """
    if type_name == "string":
        return text
    if type_name not in TYPE_PATTERNS:
        raise ValueError(
            f"cannot parse text as {type_name}; use string, {', '.join(TYPE_PATTERNS)}"
        )
    is_well_formed = text.rlike(rf"^(?:{pattern or TYPE_PATTERNS[type_name]})\z")
    return F.when(is_well_formed, text.try_cast(type_name))
