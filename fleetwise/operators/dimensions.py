"""Reading small configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small configuration table, refusing one above ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} holds more than {max_rows} rows; it is not a configuration table")
    return rows
