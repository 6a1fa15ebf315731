"""Text expressions: joining free-text columns, measuring them, and cleaning HTML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaced by a space, one match at a time from the left: a line feed, the entity
# &nbsp;, an HTML tag from '<' to the next '>', or any one code point that is not an
# ASCII letter, a pipe or an apostrophe.
ESSAY_CLEAN_PATTERN = r"\n|&nbsp;|<[^>]*>|[^A-Za-z|']"

# Leading run of ASCII letters, digits and underscores (Java's \w).
FIRST_WORD_PATTERN = r"^\w+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_text(cols: Sequence[str | Column], sep: str = " ") -> Column:
    """Join text columns with ``sep``; NULLs are skipped and empty strings kept."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def char_count(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def first_word(c: str | Column) -> Column:
    """The leading word of a category; a value that starts with another character gives ''."""
    return F.regexp_extract(_col(c), FIRST_WORD_PATTERN, 0)


def clean_words(c: str | Column, pattern: str = ESSAY_CLEAN_PATTERN) -> Column:
    """Replace every match of ``pattern`` by one space; spaces are neither collapsed nor trimmed."""
    return F.regexp_replace(_col(c), pattern, " ")
