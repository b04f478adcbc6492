"""Column-rename rules from a hand-kept mapping table.

Rules are rows of ``OWNER, TABLE_NAME, OLD_COL_NM, NEW_COL_NM``. They apply
where owner and table name match exactly (case and spaces count); the old
column name matches a column after lower-casing. All renames of a table happen
at once, so chains (a->b, b->c) and swaps do not cascade. Rules are metadata:
they are collected to the driver once per job, never the table data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RenameConflict(ValueError):
    """Raised when rules would give one column two names, or two columns one name."""


def mapping_filter(mapping: DataFrame, owner: str, table: str) -> DataFrame:
    """Rules of one table: two exact, case-sensitive equalities."""
    return mapping.filter((F.col("OWNER") == owner) & (F.col("TABLE_NAME") == table))


def applicable_rules(mapping: DataFrame, tables: DataFrame, exempt: Sequence[str] = ()) -> DataFrame:
    """Rules that apply to each ``(owner, table_name)`` of ``tables``, de-duplicated.

    ``old_col`` is the rule's old name in lower case and ``new_col`` the new name
    as written. Rules with a null old name are left out; exempt owners get none.
    """
    rules = mapping.filter(F.col("OLD_COL_NM").isNotNull()).select(
        F.col("OWNER").alias("owner"), F.col("TABLE_NAME").alias("table_name"),
        F.lower("OLD_COL_NM").alias("old_col"), F.col("NEW_COL_NM").alias("new_col"),
    )
    targets = tables.select("owner", "table_name").filter(~F.col("owner").isin(*exempt)) if exempt else tables
    return rules.join(targets.select("owner", "table_name").distinct(), ["owner", "table_name"], "left_semi").distinct()


def collect_rules(rules: DataFrame) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """Gather applicable rules (a small metadata table) as ``{(owner, table): [(old, new)]}``."""
    out: dict[tuple[str, str], list[tuple[str, str]]] = defaultdict(list)
    for row in rules.select("owner", "table_name", "old_col", "new_col").collect():
        out[(row["owner"], row["table_name"])].append((row["old_col"], row["new_col"]))
    return dict(out)


def rename_plan(columns: Sequence[str], rules: Iterable[tuple[str, str | None]]) -> dict[str, str]:
    """Map each renamed source column to its new name; fail on conflicting rules.

    Identical repeated rules count once; rules for absent columns and rules
    without a new name are ignored.
    """
    by_old: dict[str, set[str]] = defaultdict(set)
    for old, new in rules:
        if old is not None and new is not None:
            by_old[old.lower()].add(new)
    plan: dict[str, str] = {}
    for col in columns:
        news = by_old.get(col.lower())
        if not news:
            continue
        if len(news) > 1:
            raise RenameConflict(f"column {col!r} is mapped to several names: {sorted(news)}")
        plan[col] = next(iter(news))
    final = [plan.get(c, c) for c in columns]
    dupes = sorted({n for n in final if final.count(n) > 1})
    if dupes:
        raise RenameConflict(f"renaming gives duplicate column names: {dupes}")
    return plan


def rename_by_mapping(df: DataFrame, rules: Iterable[tuple[str, str | None]]) -> DataFrame:
    """Rename all matched columns at once, keeping every column and its order."""
    plan = rename_plan(df.columns, rules)
    return df.toDF(*[plan.get(c, c) for c in df.columns])


def select_by_mapping(df: DataFrame, rules: Iterable[tuple[str, str | None]]) -> DataFrame:
    """Keep only renamed columns, in source order, under their new names."""
    plan = rename_plan(df.columns, rules)
    cols: list[Column] = [F.col(f"`{c}`").alias(plan[c]) for c in df.columns if c in plan]
    return df.select(*cols)
