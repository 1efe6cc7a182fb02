"""String helpers with literal (not regular-expression) semantics."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_part_or_null(s: Column, delimiter: str, index: int) -> Column:
    """Element ``index`` (0-based) of ``s`` split on a literal delimiter.

    NULL when ``s`` is NULL or has too few parts. Parts are kept untrimmed.
    """
    return F.get(F.split(s, re.escape(delimiter)), F.lit(index))


def split_parts(s: Column, delimiter: str) -> Column:
    """All parts of ``s`` split on a literal delimiter."""
    return F.split(s, re.escape(delimiter))


def starts_with(s: Column, prefix: str) -> Column:
    """Case-sensitive prefix test; NULL for a NULL string."""
    return F.left(s, F.lit(len(prefix))) == F.lit(prefix)


def blank_to_null(s: Column) -> Column:
    """NULL for exactly the empty string; white space is kept."""
    return F.nullif(s, F.lit(""))
