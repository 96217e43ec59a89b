"""Column expressions that turn raw text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and never call Python per row.

Rules:

- A flag is true exactly when the text is ``t``; any other text (``T``,
  ``true``, `` t``, empty) is false and null stays null.
- A percentage loses its first ``%`` and is read as a decimal number, then
  divided by 100. ``67`` therefore reads as 0.67 and ``5%%`` as null.
- Money loses its first ``$`` and then its first ``,`` and is read as a
  decimal number, so ``$1,234,567.0`` keeps a comma and reads as null
  unless ``all_separators=True`` removes every comma.
- Reading ignores surrounding white space; text that is not a number gives
  null rather than an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_first(c: ColumnLike, token: str) -> Column:
    """Remove the first occurrence of ``token`` (null stays null)."""
    return F.array_join(F.split(_col(c), re.escape(token), 2), "")


def read_number(c: ColumnLike) -> Column:
    """Read text as a double; surrounding white space is ignored and
    anything that is not a number becomes null."""
    return _col(c).try_cast("double")


def clean_flag(c: ColumnLike) -> Column:
    """``'t'`` → true, other text → false, null → null."""
    return _col(c) == F.lit("t")


def clean_percentage(c: ColumnLike) -> Column:
    """``'67%'`` → 0.67; the first ``%`` is dropped, then divide by 100."""
    return read_number(remove_first(c, "%")) / F.lit(100.0)


def clean_money(c: ColumnLike, all_separators: bool = False) -> Column:
    """``'$1,325.0'`` → 1325.0; drops the first ``$`` then the first ``,``.

    With ``all_separators=True`` every ``,`` is dropped instead, so prices
    of a million or more parse too.
    """
    no_dollar = remove_first(c, "$")
    if all_separators:
        digits = F.regexp_replace(no_dollar, ",", "")
    else:
        digits = remove_first(no_dollar, ",")
    return read_number(digits)


def flag_is_unusual(c: ColumnLike) -> Column:
    """True for flag text that is neither ``t`` nor ``f`` (cleaning still
    reads it as false); null for null."""
    return ~_col(c).isin("t", "f")


#: Cleaning applied to each raw column, by table.
COMPANY_CLEANING = {
    "iata_approved": clean_flag,
    "company_rating": clean_percentage,
}

SHUTTLE_CLEANING = {
    "d_check_complete": clean_flag,
    "moon_clearance_complete": clean_flag,
    "price": clean_money,
}
