"""The department report, hierarchies and refreshed copies."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.oracle import assert_same
from tidewater.operators.hierarchy import all_ancestors
from tidewater.plans import budgets, budgets_sql

SINCE = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
EARLY, LATE = [dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (1, 7)]
COLUMNS = "id int, made timestamp, changed timestamp, amount int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_departments_include_all_below_them(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same(budgets.department_budget_rollup(spark, root), budgets_sql.DEPARTMENT_BUDGET_ROLLUP, root)


def test_departments_in_a_circle_count_each_line_once(spark, tmp_dir):
    tables = {
        "dept_codes": ("dept_cd string, upper_dept_cd string",
                       [("A ", "B"), ("B", "C  "), ("C", "A"), ("D", "A"), ("D  ", "A"), ("a", None), ("E", "gone")]),
        "budget_lines": ("bdgt_id long, dept_cd string, fisc_yr int, bdgt_amt decimal(18,2), exec_amt decimal(18,2)",
                         [(1, "A", 2024, 1, None), (2, "D ", 2024, 2, None), (3, "a", 2024, 4, 1), (4, "X", 2025, None, 5),
                          (5, "E", 2025, 7, 7)]),
        "contract_info": ("bdgt_id long, ctrt_amt decimal(20,2)", [(2, 10), (2, 20), (4, None), (None, 99)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(_decimals(rows, schema), schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    found = {(r.dept_cd, r.fisc_yr): (r.n_lines, r.budget, r.executed, r.contracted)
                   for r in budgets.department_budget_rollup(spark, tmp_dir).collect()}
    both = (2, 3, None, 30)
    assert found == {("A", 2024): both, ("B", 2024): both, ("C", 2024): both, ("D", 2024): (1, 2, None, 30),
                           ("a", 2024): (1, 4, 1, None), ("X", 2025): (1, None, 5, None), ("E", 2025): (1, 7, 7, None),
                           ("gone", 2025): (1, 7, 7, None)}


def _decimals(rows, schema):
    exact = ["decimal" in column for column in schema.split(", ")]
    return [tuple(Decimal(v) if e and v is not None else v for v, e in zip(row, exact)) for row in rows]


def test_long_chains_are_followed_to_the_top(spark):
    chain = spark.range(40).selectExpr("id as node", "id + 1 as above")
    assert all_ancestors(chain).count() == 40 * 41 // 2
