import os

import pytest

from tests.oracle import assert_same
from tidewater.plans import events, events_sql, full_load, full_load_sql, listings, listings_sql, wal, wal_sql

CASES = [
    (full_load.manifest_name_split, full_load_sql.MANIFEST_NAME_SPLIT),
    (full_load.rename_rule_lookup, full_load_sql.RENAME_RULE_LOOKUP),
    (full_load.rename_budget_columns, full_load_sql.RENAME_BUDGET_COLUMNS),
    (full_load.select_by_mapping, full_load_sql.SELECT_BY_MAPPING),
    (full_load.global_view_copy, full_load_sql.GLOBAL_VIEW_COPY),
    (full_load.jdbc_range_scan, full_load_sql.JDBC_RANGE_SCAN),
    (listings.listing_delimited_load, listings_sql.LISTING_DELIMITED_LOAD),
    (events.reading_conform_schema, events_sql.READING_CONFORM_SCHEMA),
    (events.reading_hour_segments, events_sql.READING_HOUR_SEGMENTS),
    (events.reading_time_parse, events_sql.READING_TIME_PARSE),
    (events.video_item_explode, events_sql.VIDEO_ITEM_EXPLODE),
    (events.video_time_parts, events_sql.VIDEO_TIME_PARTS),
    (wal.wal_slot_capture, wal_sql.WAL_SLOT_CAPTURE),
    (events.reading_partition_expiry, events_sql.READING_PARTITION_EXPIRY),
    (events.video_current_titles, events_sql.VIDEO_CURRENT_TITLES),
    (events.reading_event_ingest, events_sql.READING_EVENT_INGEST),
    (events.reading_hourly_files, events_sql.READING_HOURLY_FILES),
    (events.video_event_ingest, events_sql.VIDEO_EVENT_INGEST),
    (events.video_hourly_files, events_sql.VIDEO_HOURLY_FILES),
    (wal.wal_daily_kind_summary, wal_sql.WAL_DAILY_KIND_SUMMARY),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, query, expected_sql):
    root = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, root), expected_sql, root)
