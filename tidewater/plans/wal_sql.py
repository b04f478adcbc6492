"""Expected-result SQL (DuckDB) for the slot queries that need no exact number text."""

# Distinct slot records with their log position halves, commit instant and change count.
WAL_SLOT_CAPTURE = r"""
SELECT DISTINCT lsn, xid,
       TRY_CAST('0x' || split_part(lsn, '/', 1) AS BIGINT) AS lsn_hi,
       TRY_CAST('0x' || split_part(lsn, '/', 2) AS BIGINT) AS lsn_lo,
       TRY_CAST(json_extract_string(data, '$.timestamp') AS TIMESTAMPTZ) AS commit_ts,
       CAST(coalesce(json_array_length(data, '$.change'), 0) AS INTEGER) AS n_changes,
       data
FROM slot_records
"""

# Changes per UTC commit day and kind; keys are the new id for inserts, the old key otherwise.
WAL_DAILY_KIND_SUMMARY = r"""
WITH recs AS (SELECT DISTINCT lsn, data FROM slot_records),
changes AS (
    SELECT lsn, TRY_CAST(json_extract_string(data, '$.timestamp') AS TIMESTAMPTZ) AS ts,
           json_extract(data, '$.change[' || i || ']') AS c
    FROM recs, range(CAST(coalesce(json_array_length(data, '$.change'), 0) AS BIGINT)) AS t(i)
),
keyed AS (
    SELECT lsn, ts, json_extract_string(c, '$.kind') AS kind,
           CASE WHEN json_extract_string(c, '$.kind') = 'insert'
                THEN TRY_CAST(json_extract_string(c, '$.columnvalues[' ||
                     (list_position(CAST(json_extract(c, '$.columnnames') AS VARCHAR[]), 'id') - 1) || ']') AS BIGINT)
                ELSE TRY_CAST(json_extract_string(c, '$.oldkeys.keyvalues[0]') AS BIGINT) END AS k
    FROM changes
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS commit_day, kind, count(*) AS n_changes,
       count(DISTINCT lsn) AS n_transactions, count(DISTINCT k) AS n_keys
FROM keyed
GROUP BY 1, 2
"""
