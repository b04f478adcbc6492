import pytest

from tidewater.operators import mapping as M
from tidewater.plans.full_load import manifest_names, reconcile


def test_swap_and_chain_apply_at_once(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = M.rename_by_mapping(df, [("A", "b"), ("B", "a"), ("c", "C2"), ("absent", "X"), ("A", "b")])
    assert out.columns == ["b", "a", "C2"]
    assert out.first().asDict() == {"b": 1, "a": 2, "C2": 3}


def test_conflicts_fail(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(M.RenameConflict):
        M.rename_by_mapping(df, [("a", "x"), ("a", "y")])
    with pytest.raises(M.RenameConflict):
        M.rename_by_mapping(df, [("a", "b")])


def test_select_by_mapping_keeps_source_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = M.select_by_mapping(df, [("c", "C"), ("a", "A")])
    assert out.columns == ["A", "C"]


def test_rules_match_exactly_and_skip_exempt(spark):
    rules = spark.createDataFrame(
        [("FIN0", "T1", "COL_A", "A"), ("fin0", "T1", "COL_B", "B"), ("FIN0", "T1 ", "COL_C", "C"),
         ("MST0", "D", "X", "Y"), ("FIN0", "T1", None, "Z"), ("FIN0", "T1", "COL_A", "A")],
        "OWNER string, TABLE_NAME string, OLD_COL_NM string, NEW_COL_NM string")
    tables = spark.createDataFrame([("FIN0", "T1"), ("MST0", "D")], "owner string, table_name string")
    got = sorted(tuple(r) for r in M.applicable_rules(rules, tables, ["MST0"]).collect())
    assert got == [("FIN0", "T1", "col_a", "A")]


def test_manifest_split(spark):
    m = spark.createDataFrame([("FIN0.BUDGET_LINES", True), ("NODOT", False), ("A.B.C", False)],
                              "qualified_name string, enabled boolean")
    got = {r["qualified_name"]: (r["owner"], r["table_name"], r["source_table"]) for r in manifest_names(m).collect()}
    assert got["FIN0.BUDGET_LINES"] == ("FIN0", "BUDGET_LINES", "fin0.budget_lines")
    assert got["NODOT"] == ("NODOT", None, "nodot")
    assert got["A.B.C"] == ("A", "B.C", "a.b.c")


def test_reconcile_counts_multisets(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    dst = spark.createDataFrame([(1, "a"), (2, None), (4, "d")], "x int, y string")
    assert reconcile(src, dst) == {"source_rows": 4, "target_rows": 3, "only_in_source": 2, "only_in_target": 1}
