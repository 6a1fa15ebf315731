"""Value-level column expressions: casts, sentinels, category levels and 0/1 flags."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_double(c: str | Column) -> Column:
    """Text to double; text that is not a number gives NULL, also ``nan``, ``Infinity`` and ``68d``."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def sentinel_to_null(c: str | Column, sentinel: str = "-1") -> Column:
    """NULL where the raw text equals ``sentinel`` exactly, else the text cast to double.

    The comparison happens on the text, before the cast, so ``-1.0`` is a value and only
    the literal sentinel means unknown.
    """
    raw = _col(c)
    return F.when(raw == F.lit(sentinel), F.lit(None).cast("double")).otherwise(to_double(raw))


def missing_level(c: str | Column, level: str = "missing") -> Column:
    """Give NULL its own category level; every other value is kept exactly."""
    return F.coalesce(_col(c), F.lit(level))


def flag_in(c: str | Column, values: Iterable[str], null_as: int | None = 0) -> Column:
    """1 when the value is one of ``values`` (exact match), else 0.

    A NULL input gives ``null_as``: 0 by default, or NULL when ``null_as`` is None.
    """
    flag = _col(c).isin(list(values)).cast("int")
    return flag if null_as is None else F.coalesce(flag, F.lit(null_as))


def indicator_name(prefix: str, label: str) -> str:
    """Column name for a label's indicator: the prefix plus the label without spaces or '/'."""
    return prefix + re.sub(r"\s|/", "", label)


def match_flags(
    c: str | Column, labels: Iterable[str], prefix: str, mode: str = "exact"
) -> dict[str, Column]:
    """One 0/1 column per label, named by ``indicator_name``.

    ``mode="exact"`` flags values equal to the label (a pattern without wildcards);
    ``mode="contains"`` flags values containing it.  Names that collide after
    removing spaces and slashes are rejected, since one would silently overwrite another.
    """
    out: dict[str, Column] = {}
    for label in labels:
        name = indicator_name(prefix, label)
        if name in out:
            raise ValueError(f"indicator name {name!r} is produced by two labels")
        if mode == "exact":
            test = _col(c) == F.lit(label)
        elif mode == "contains":
            test = _col(c).contains(label)
        else:
            raise ValueError(f"unknown match mode {mode!r}")
        out[name] = F.coalesce(test.cast("int"), F.lit(0))
    return out


def replace_value(c: str | Column, old: str, new: str) -> Column:
    """Replace one exact value by another; NULL stays NULL."""
    col = _col(c)
    return F.when(col == F.lit(old), F.lit(new)).otherwise(col)


def prefix_label(prefix: str, c: str | Column) -> Column:
    """Turn a number into a category label such as ``cyl_6``; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def padded_label(prefix: str, c: str | Column, width: int = 2) -> Column:
    """``prefix`` plus the integer zero-padded to ``width`` digits (``Fold01``); wider numbers are kept whole."""
    return F.format_string(f"{prefix}%0{width}d", _col(c).cast("int"))
