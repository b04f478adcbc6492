"""Expected-result SQL (DuckDB) for the manifest, rename and copy queries, used to test them."""

# Manifest entries split at the first '.'.
MANIFEST_NAME_SPLIT = r"""
SELECT qualified_name,
       CASE WHEN strpos(qualified_name, '.') > 0 THEN split_part(qualified_name, '.', 1) ELSE qualified_name END AS owner,
       CASE WHEN strpos(qualified_name, '.') > 0 THEN substr(qualified_name, strpos(qualified_name, '.') + 1) END
           AS table_name,
       lower(qualified_name) AS source_table,
       enabled
FROM table_manifest
"""

# Rules of enabled, non-exempt tables, matched exactly; identical rules once.
RENAME_RULE_LOOKUP = r"""
WITH enabled AS (
    SELECT split_part(qualified_name, '.', 1) AS owner,
           substr(qualified_name, strpos(qualified_name, '.') + 1) AS table_name
    FROM table_manifest
    WHERE enabled AND strpos(qualified_name, '.') > 0
)
SELECT DISTINCT r.OWNER AS owner, r.TABLE_NAME AS table_name, lower(r.OLD_COL_NM) AS old_col, r.NEW_COL_NM AS new_col
FROM rename_rules r
JOIN enabled e ON r.OWNER = e.owner AND r.TABLE_NAME = e.table_name
WHERE r.OLD_COL_NM IS NOT NULL AND r.OWNER <> 'MST0'
"""

# budget_lines under the FIN0 BUDGET_LINES renames, every column kept in order.
RENAME_BUDGET_COLUMNS = r"""
SELECT bdgt_id AS BUDGET_ID, fisc_yr AS fiscal_year, dept_cd, acct_cd, bdgt_nm, bdgt_amt AS BUDGET_AMOUNT,
       exec_amt AS BDGT_AMT, rmk AS REMARK, reg_dt, upd_dt
FROM budget_lines
"""

# Only the renamed budget_lines columns, in source order.
SELECT_BY_MAPPING = r"""
SELECT bdgt_id AS BUDGET_ID, fisc_yr AS fiscal_year, bdgt_amt AS BUDGET_AMOUNT, exec_amt AS BDGT_AMT, rmk AS REMARK
FROM budget_lines
"""

# contract_info under the FIN0 CONTRACT_INFO renames (a swap included).
GLOBAL_VIEW_COPY = r"""
SELECT ctrt_no, ctrt_nm AS VNDR_NM, vndr_nm AS CTRT_NM, ctrt_amt, ctrt_dt AS CONTRACT_DATE, end_dt,
       stat_cd AS STATUS_CODE, dept_cd, bdgt_id
FROM contract_info
"""

# Every budget_lines row, unchanged.
JDBC_RANGE_SCAN = "SELECT * FROM budget_lines"
