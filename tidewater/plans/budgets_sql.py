"""Expected-result SQL (DuckDB) for the budget reports, used to test them."""

# Each line counts once for its own department and for every one above it.
DEPARTMENT_BUDGET_ROLLUP = r"""
WITH RECURSIVE links AS (
    SELECT DISTINCT rtrim(dept_cd, ' ') AS dept, rtrim(upper_dept_cd, ' ') AS above
    FROM dept_codes
    WHERE upper_dept_cd IS NOT NULL
), reached AS (
    SELECT dept, above FROM links
    UNION
    SELECT r.dept, l.above FROM reached r JOIN links l ON l.dept = r.above
), counted_for AS (
    SELECT dept, above FROM reached
    UNION
    SELECT rtrim(dept_cd, ' '), rtrim(dept_cd, ' ') FROM budget_lines
), lines AS (
    SELECT b.*, (SELECT sum(ctrt_amt) FROM contract_info c WHERE c.bdgt_id = b.bdgt_id) AS contracted
    FROM budget_lines b
)
SELECT above AS dept_cd, fisc_yr, count(*) AS n_lines, sum(bdgt_amt) AS budget, sum(exec_amt) AS executed,
       sum(contracted) AS contracted
FROM lines JOIN counted_for ON dept = rtrim(dept_cd, ' ')
GROUP BY above, fisc_yr
"""
