"""Expected-result SQL (DuckDB) for the event-feed queries, used to test them."""

# Elements of the records array of each distinct message, with their position.
_READING_RECORDS = r"""
WITH msgs AS (SELECT DISTINCT message_id, publish_time, data FROM reading_messages),
docs AS (SELECT message_id, try(decode(data)) AS txt FROM msgs),
arrays AS (
    SELECT message_id, json_extract(txt, '$.records') AS arr FROM docs
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.records') = 'ARRAY'
),
recs AS (
    SELECT message_id, i AS position, json_extract(arr, '$[' || i || ']') AS r
    FROM arrays, range(CAST(json_array_length(arr) AS BIGINT)) AS t(i)
),
typed AS (
    SELECT message_id, CAST(position AS INTEGER) AS position,
           json_extract_string(r, '$.gender') AS gender,
           CASE WHEN regexp_full_match(json_extract_string(r, '$.data'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(r, '$.data') AS BIGINT) END AS data,
           json_extract_string(r, '$.Check') AS "Check",
           json_extract_string(r, '$.date') AS date_text
    FROM recs
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM typed
)
"""

READING_CONFORM_SCHEMA = _READING_RECORDS + r"""
SELECT message_id, position, gender, data, "Check", ts AT TIME ZONE 'UTC' AS date FROM timed
"""

READING_HOUR_SEGMENTS = _READING_RECORDS + r"""
, good AS (SELECT DISTINCT gender, data, "Check", ts FROM timed WHERE ts IS NOT NULL)
SELECT date_trunc('hour', ts) AT TIME ZONE 'UTC' AS hour_start, min(ts) AT TIME ZONE 'UTC' AS first_ts,
       max(ts) AT TIME ZONE 'UTC' AS last_ts, count(*) AS n_rows
FROM good GROUP BY date_trunc('hour', ts)
"""

READING_TIME_PARSE = _READING_RECORDS + r"""
SELECT DISTINCT date_text, ts AT TIME ZONE 'UTC' AS date_ts FROM timed WHERE date_text IS NOT NULL
"""

_VIDEO_ITEMS = r"""
WITH msgs AS (SELECT DISTINCT message_id, publish_time, data FROM video_messages),
docs AS (SELECT message_id, try(decode(data)) AS txt FROM msgs),
arrays AS (
    SELECT message_id, json_extract(txt, '$.items') AS arr FROM docs
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.items') = 'ARRAY'
),
items AS (
    SELECT message_id, CAST(i AS INTEGER) AS position, json_extract(arr, '$[' || i || ']') AS r
    FROM arrays, range(CAST(json_array_length(arr) AS BIGINT)) AS t(i)
)
"""

VIDEO_ITEM_EXPLODE = _VIDEO_ITEMS + r"""
SELECT message_id, position,
       json_extract_string(r, '$.kind') AS kind, json_extract_string(r, '$.videoId') AS "videoId",
       json_extract_string(r, '$.publishedAt') AS "publishedAt", json_extract_string(r, '$.channelId') AS "channelId",
       json_extract_string(r, '$.title') AS title, json_extract_string(r, '$.description') AS description
FROM items
"""

VIDEO_TIME_PARTS = _VIDEO_ITEMS + r"""
, texts AS (SELECT DISTINCT json_extract_string(r, '$.publishedAt') AS p FROM items),
parsed AS (
    SELECT p, try_strptime(p, '%Y-%m-%d %H:%M:%S') AS ts FROM texts
    WHERE regexp_full_match(p, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT p AS "publishedAt", strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
       strftime(ts, '%H') AS hour
FROM parsed WHERE ts IS NOT NULL
"""

# Days of distinct valid readings with their row counts and whether they are 90 days old as of 2025-04-20.
READING_PARTITION_EXPIRY = _READING_RECORDS + r"""
, good AS (SELECT DISTINCT gender, data, "Check", ts FROM timed WHERE ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, CAST(ts AS DATE) + INTERVAL 90 DAY <= DATE '2025-04-20' AS expired
FROM good GROUP BY CAST(ts AS DATE)
"""

# Latest item per videoId over every message (copies included): publish time, message id, position.
VIDEO_CURRENT_TITLES = r"""
WITH docs AS (SELECT message_id, publish_time, try(decode(data)) AS txt FROM video_messages),
arrays AS (
    SELECT message_id, publish_time, json_extract(txt, '$.items') AS arr FROM docs
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.items') = 'ARRAY'
),
items AS (
    SELECT message_id, publish_time, i AS position, json_extract(arr, '$[' || i || ']') AS r
    FROM arrays, range(CAST(json_array_length(arr) AS BIGINT)) AS t(i)
),
fields AS (
    SELECT message_id, publish_time, position,
           json_extract_string(r, '$.videoId') AS vid, json_extract_string(r, '$.kind') AS kind,
           json_extract_string(r, '$.publishedAt') AS p, json_extract_string(r, '$.channelId') AS ch,
           json_extract_string(r, '$.title') AS title, json_extract_string(r, '$.description') AS description
    FROM items
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vid ORDER BY publish_time DESC, message_id DESC, position DESC) AS rn
    FROM fields WHERE vid IS NOT NULL
)
SELECT vid AS "videoId", kind,
       CASE WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(p, '%Y-%m-%d %H:%M:%S') END
           AS "publishedAt",
       ch AS "channelId", title, description, publish_time AS last_publish_time
FROM ranked WHERE rn = 1
"""

_READINGS_KEPT = _READING_RECORDS + r"""
, good AS (SELECT DISTINCT gender, data, "Check", ts FROM timed WHERE ts IS NOT NULL)
"""

# Distinct valid readings whose day is within 90 days of 2025-04-20.
READING_EVENT_INGEST = _READINGS_KEPT + r"""
SELECT gender, data, "Check", ts AT TIME ZONE 'UTC' AS date, CAST(ts AS DATE) AS day
FROM good WHERE CAST(ts AS DATE) + INTERVAL 90 DAY > DATE '2025-04-20'
"""

# Distinct valid readings with their UTC hour folders.
READING_HOURLY_FILES = _READINGS_KEPT + r"""
SELECT gender, data, "Check", ts AT TIME ZONE 'UTC' AS date, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month,
       strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour
FROM good
"""

_VIDEO_GOOD = _VIDEO_ITEMS + r"""
, fields AS (
    SELECT json_extract_string(r, '$.kind') AS kind, json_extract_string(r, '$.videoId') AS vid,
           json_extract_string(r, '$.publishedAt') AS p, json_extract_string(r, '$.channelId') AS ch,
           json_extract_string(r, '$.title') AS title, json_extract_string(r, '$.description') AS description
    FROM items
),
good AS (
    SELECT DISTINCT kind, vid, try_strptime(p, '%Y-%m-%d %H:%M:%S') AS ts, ch, title, description FROM fields
    WHERE regexp_full_match(p, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(p, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
"""

# Distinct valid video items whose day is within 90 days of 2025-04-20.
VIDEO_EVENT_INGEST = _VIDEO_GOOD + r"""
SELECT kind, vid AS "videoId", ts AS "publishedAt", ch AS "channelId", title, description, CAST(ts AS DATE) AS day
FROM good WHERE CAST(ts AS DATE) + INTERVAL 90 DAY > DATE '2025-04-20'
"""

# Distinct valid video items with their hour folders.
VIDEO_HOURLY_FILES = _VIDEO_GOOD + r"""
SELECT kind, vid AS "videoId", ts AS "publishedAt", ch AS "channelId", title, description,
       strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour
FROM good
"""
