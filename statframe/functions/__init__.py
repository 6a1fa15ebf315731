"""Column expressions: casts, sentinels, flags, labels and text cleaning.

All of them build built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from statframe.functions.text import (
    ESSAY_CLEAN_PATTERN,
    char_count,
    clean_words,
    first_word,
    join_text,
)
from statframe.functions.values import (
    flag_in,
    indicator_name,
    match_flags,
    missing_level,
    padded_label,
    prefix_label,
    replace_value,
    sentinel_to_null,
    to_double,
)

__all__ = [
    "ESSAY_CLEAN_PATTERN",
    "char_count",
    "clean_words",
    "first_word",
    "flag_in",
    "indicator_name",
    "join_text",
    "match_flags",
    "missing_level",
    "padded_label",
    "prefix_label",
    "replace_value",
    "sentinel_to_null",
    "to_double",
]
