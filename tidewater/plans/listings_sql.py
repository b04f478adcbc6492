"""Expected-result SQL (DuckDB) for the listing load, used to test it."""

# Each line split at every comma; fields 1-4 by position; price an optional minus and digits.
LISTING_DELIMITED_LOAD = r"""
WITH parts AS (SELECT string_split(line, ',') AS p FROM listing_lines)
SELECT p[1] AS id,
       CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS price,
       p[3] AS manufacturer,
       p[4] AS condition
FROM parts
"""
