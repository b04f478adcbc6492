"""Name handling for manifests of qualified table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_names(col: Column) -> Column:
    """Lower-case a table or column name (ASCII and Unicode letters alike)."""
    return F.lower(col)


def split_qualified_name(col: Column) -> tuple[Column, Column]:
    """Split ``OWNER.TABLE`` at the first '.'; the table part is null without a '.'.

    Returns ``(owner, table)``; nothing is trimmed.
    """
    pos = F.instr(col, ".")
    owner = F.when(pos > 0, F.substring_index(col, ".", 1)).otherwise(col)
    table = F.when(pos > 0, col.substr(pos + 1, F.length(col))).otherwise(
        F.lit(None).cast("string")
    )
    return owner, table
