"""Expected-result SQL (DuckDB) for the change-message reports, used to test them.

Each constant states what one report returns, over the same tables registered
as views under their own names. DuckDB's JSON reader does not take
single-quoted JSON, so those messages are normalised here by swapping quote
characters (they carry no apostrophes); 20-digit decimals, which its JSON
reader rounds, are taken from the message text.
"""

# Distinct valid changes: one row per (tbl, lsn), with the smallest message id.
VALID_CHANGES = r"""
WITH decoded AS (
    SELECT message_id, publish_time, ordering_key, data, try(decode(data)) AS txt
    FROM change_messages
),
texts AS (
    SELECT message_id, publish_time, txt,
           CASE WHEN regexp_matches(txt, '^\s*\{\s*''') THEN replace(txt, '''', '"') ELSE txt END AS js
    FROM decoded
    WHERE data IS NOT NULL AND octet_length(data) > 0 AND txt IS NOT NULL
),
objects AS (
    SELECT * FROM texts WHERE json_valid(js) AND json_type(js) = 'OBJECT'
),
fields AS (
    SELECT message_id, publish_time, txt, js,
           json_extract_string(js, '$.payload.source.table') AS tbl,
           TRY_CAST(json_extract_string(js, '$.payload.source.lsn') AS BIGINT) AS lsn,
           json_extract_string(js, '$.payload.op') AS op,
           TRY_CAST(json_extract_string(js, '$.payload.source.ts_ms') AS BIGINT) AS ts_ms,
           CASE WHEN json_type(js, '$.payload.after') = 'OBJECT' THEN 'after' ELSE 'before' END AS side
    FROM objects
),
valid AS (
    SELECT *,
           TRY_CAST(json_extract_string(js, '$.payload.' || side || '.id') AS BIGINT) AS id
    FROM fields
    WHERE op IN ('c', 'u', 'd', 'r') AND tbl IS NOT NULL AND lsn IS NOT NULL
),
changes AS (
    SELECT tbl, lsn, min(message_id) AS message_id, min(publish_time) AS publish_time,
           arg_min(op, message_id) AS op, arg_min(ts_ms, message_id) AS ts_ms, arg_min(id, message_id) AS id,
           arg_min(js, message_id) AS js, arg_min(side, message_id) AS side
    FROM valid
    GROUP BY tbl, lsn
)
"""

CDC_DAILY_OP_SUMMARY = VALID_CHANGES + r"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS change_day, tbl AS "table", op,
       count(*) AS n_changes, count(DISTINCT id) AS n_keys, max(lsn) AS max_lsn
FROM changes
GROUP BY 1, 2, 3
"""

CHANGE_ARCHIVE_KEY = VALID_CHANGES + r"""
SELECT tbl AS "table", lsn, ts_ms, make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS change_ts,
       tbl || '/' || strftime(make_timestamp(ts_ms * 1000), '%Y/%m/%d') || '/' || CAST(ts_ms AS VARCHAR) || '.json'
           AS archive_key
FROM changes
"""

CDC_LATE_ARRIVALS = VALID_CHANGES + r"""
SELECT tbl AS "table", lsn, ts_ms, publish_time, epoch_ms(publish_time) - ts_ms AS lag_ms
FROM changes
WHERE epoch_ms(publish_time) - ts_ms > 3600000
"""

CDC_PUBLISH_LAG_QUANTILES = VALID_CHANGES + r"""
, lags AS (
    SELECT tbl, epoch_ms(publish_time) - ts_ms AS lag,
           row_number() OVER (PARTITION BY tbl ORDER BY epoch_ms(publish_time) - ts_ms) AS rn,
           count(*) OVER (PARTITION BY tbl) AS n
    FROM changes
)
SELECT tbl AS "table", max(n) AS n_changes,
       min(lag) FILTER (WHERE rn >= greatest(1, ceil(0.5 * n))) AS p50_ms,
       min(lag) FILTER (WHERE rn >= greatest(1, ceil(0.9 * n))) AS p90_ms,
       max(lag) AS max_ms
FROM lags
GROUP BY tbl
"""

CDC_REDELIVERY_REPORT = VALID_CHANGES + r"""
, counts AS (
    SELECT message_id, count(*) AS deliveries, min(publish_time) AS publish_time
    FROM change_messages GROUP BY message_id HAVING count(*) > 1
)
SELECT c.message_id, c.deliveries, c.publish_time,
       EXISTS (SELECT 1 FROM valid v WHERE v.message_id = c.message_id) AS valid
FROM counts c
"""

# Exact decimals of the row image, read from the message text.
_IMAGE_DECIMAL = r"""TRY_CAST(regexp_extract(js, '"' || side || '":\{[^{}]*"{field}":(-?[0-9]+(\.[0-9]+)?)', 1)
    AS DECIMAL(38, 2))"""

ACCOUNTS_CURRENT_STATE = VALID_CHANGES + r"""
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn
    FROM changes WHERE tbl = 'accounts' AND id IS NOT NULL
)
SELECT id,
       json_extract_string(js, '$.payload.after.name') AS name,
       json_extract_string(js, '$.payload.after.email') AS email,
       {balance} AS balance,
       json_extract_string(js, '$.payload.after.status') AS status,
       TRY_CAST(json_extract_string(js, '$.payload.after.branch_id') AS BIGINT) AS branch_id,
       TRY_CAST(json_extract_string(js, '$.payload.after.updated_at') AS BIGINT) AS updated_at,
       json_extract_string(js, '$.payload.after.tier') AS tier,
       lsn AS last_lsn, ts_ms AS last_ts_ms
FROM latest
WHERE rn = 1 AND op <> 'd'
""".replace("{balance}", _IMAGE_DECIMAL.replace("{field}", "balance"))

TRANSFERS_STATE_AS_OF = VALID_CHANGES + r"""
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn
    FROM changes WHERE tbl = 'transfers' AND id IS NOT NULL AND ts_ms < 1738368000000
)
SELECT id,
       TRY_CAST(json_extract_string(js, '$.payload.after.account_id') AS BIGINT) AS account_id,
       {amount} AS amount,
       json_extract_string(js, '$.payload.after.currency') AS currency,
       json_extract_string(js, '$.payload.after.memo') AS memo,
       json_extract_string(js, '$.payload.after.status') AS status,
       TRY_CAST(json_extract_string(js, '$.payload.after.created_at') AS BIGINT) AS created_at,
       lsn AS last_lsn
FROM latest
WHERE rn = 1 AND op <> 'd'
""".replace("{amount}", _IMAGE_DECIMAL.replace("{field}", "amount"))

CDC_ROW_HISTORY = VALID_CHANGES + r"""
, acc AS (
    SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY lsn) AS next_ts
    FROM changes WHERE tbl = 'accounts'
)
SELECT id, lsn, op,
       json_extract_string(js, '$.payload.after.name') AS name,
       {balance} AS balance,
       json_extract_string(js, '$.payload.after.status') AS status,
       make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS valid_from,
       make_timestamp(next_ts * 1000) AT TIME ZONE 'UTC' AS valid_to,
       next_ts IS NULL AS is_current
FROM acc
WHERE op <> 'd'
""".replace("{balance}", _IMAGE_DECIMAL.replace("{field}", "balance"))

CDC_TRANSACTION_SPREAD = VALID_CHANGES.replace(
    "arg_min(side, message_id) AS side",
    "arg_min(side, message_id) AS side, arg_min(TRY_CAST(json_extract_string(js, '$.payload.source.txId') AS BIGINT),"
    " message_id) AS tx",
) + r"""
SELECT tx AS "txId", count(*) AS n_changes, count(DISTINCT tbl) AS n_tables, min(ts_ms) AS first_ts_ms,
       max(ts_ms) AS last_ts_ms, min(publish_time) AS first_publish_time, max(publish_time) AS last_publish_time,
       epoch_ms(max(publish_time)) - epoch_ms(min(publish_time)) AS publish_spread_ms
FROM changes
WHERE tx IS NOT NULL
GROUP BY tx
"""

CHANGE_FIELD_INVENTORY = VALID_CHANGES + r"""
, keys AS (
    SELECT tbl, ts_ms, unnest(json_keys(js, '$.payload.' || side)) AS field FROM changes
)
SELECT tbl AS "table", field, count(*) AS n_changes, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM keys
GROUP BY 1, 2
"""

CHANGE_MESSAGE_DECODE = r"""
SELECT DISTINCT message_id,
       CASE WHEN data IS NULL THEN 'null'
            WHEN octet_length(data) = 0 THEN 'empty'
            WHEN try(decode(data)) IS NULL THEN 'invalid'
            ELSE 'ok' END AS status,
       CASE WHEN octet_length(data) > 0 THEN try(decode(data)) END AS text
FROM change_messages
"""

# Messages that are not valid changes, with the first failing check.
CHANGE_REJECT_QUARANTINE = r"""
WITH msgs AS (SELECT DISTINCT message_id, publish_time, ordering_key, data FROM change_messages),
decoded AS (SELECT *, try(decode(data)) AS txt FROM msgs),
texts AS (
    SELECT *, CASE WHEN regexp_matches(txt, '^\s*\{\s*''') THEN replace(txt, '''', '"') ELSE txt END AS js
    FROM decoded
),
parsed AS (
    SELECT *, CASE WHEN json_valid(js) THEN js END AS vjs FROM texts
),
checked AS (
    SELECT message_id, publish_time, ordering_key,
           CASE WHEN data IS NULL THEN 'null'
                WHEN octet_length(data) = 0 THEN 'empty'
                WHEN txt IS NULL THEN 'utf8'
                WHEN vjs IS NULL OR json_type(vjs) <> 'OBJECT' THEN 'json'
                WHEN coalesce(json_extract_string(vjs, '$.payload.op'), '') NOT IN ('c', 'u', 'd', 'r')
                     OR json_extract_string(vjs, '$.payload.source.table') IS NULL
                     OR TRY_CAST(json_extract_string(vjs, '$.payload.source.lsn') AS BIGINT) IS NULL THEN 'envelope'
           END AS reason
    FROM parsed
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

# One row per distinct valid change in change-log columns; decimals taken from the text.
_IMAGE_TEXT = "json_extract_string(js, '$.payload.' || side || '.{f}')"
_IMAGE_LONG = "TRY_CAST(json_extract_string(js, '$.payload.' || side || '.{f}') AS BIGINT)"
CHANGELOG_ROWS = VALID_CHANGES + r"""
SELECT id,
       {name} AS row_name, {email} AS email, {balance} AS balance, {status} AS status,
       {branch_id} AS branch_id, {updated_at} AS updated_at, {tier} AS tier, {account_id} AS account_id,
       {amount} AS amount, {currency} AS currency, {memo} AS memo, {created_at} AS created_at,
       {code} AS code, {city} AS city,
       json_extract_string(js, '$.payload.source.version') AS version,
       json_extract_string(js, '$.payload.source.connector') AS connector,
       json_extract_string(js, '$.payload.source.name') AS name,
       ts_ms,
       json_extract_string(js, '$.payload.source.snapshot') AS snapshot,
       json_extract_string(js, '$.payload.source.db') AS db,
       json_extract_string(js, '$.payload.source.schema') AS schema,
       tbl AS "table",
       TRY_CAST(json_extract_string(js, '$.payload.source.txId') AS BIGINT) AS "txId",
       lsn, op
FROM changes
"""
for _f in ("name", "email", "status", "tier", "currency", "memo", "code", "city"):
    CHANGELOG_ROWS = CHANGELOG_ROWS.replace("{" + _f + "}", _IMAGE_TEXT.replace("{f}", _f))
for _f in ("branch_id", "updated_at", "account_id", "created_at"):
    CHANGELOG_ROWS = CHANGELOG_ROWS.replace("{" + _f + "}", _IMAGE_LONG.replace("{f}", _f))
for _f in ("balance", "amount"):
    CHANGELOG_ROWS = CHANGELOG_ROWS.replace("{" + _f + "}", _IMAGE_DECIMAL.replace("{field}", _f))
