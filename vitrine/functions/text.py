"""Text expressions that mirror Python string semantics on Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default (str.isspace): ASCII
# whitespace, the separators U+001C..U+001F, NEL, NBSP, OGHAM SPACE MARK,
# U+2000..U+200A, LINE/PARAGRAPH SEPARATOR, NNBSP, MMSP and IDEOGRAPHIC SPACE.
PY_WHITESPACE_CLASS = "[\\t\\n\\x0b\\x0c\\r \\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``."""
    return F.regexp_replace(col, f"^{PY_WHITESPACE_CLASS}+|{PY_WHITESPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the text is null or only white space."""
    return col.isNull() | (py_strip(col) == F.lit(""))


def head_chars(col: Column, n: int) -> Column:
    """The first ``n`` characters (code points), like ``s[:n]``."""
    return F.substring(col, 1, n)


def like_escape_literal(term: str) -> str:
    """Escape backslashes so a user term can be used as an ILIKE pattern.

    ``%`` and ``_`` keep their wildcard meaning; a backslash becomes a
    literal backslash instead of an escape.
    """
    return term.replace("\\", "\\\\")
