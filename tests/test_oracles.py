import os

import pytest

from tests.oracle import assert_same
from tidewater.plans import cdc_reports
from tidewater.plans import cdc_reports_sql as sql

CASES = [
    (cdc_reports.cdc_daily_op_summary, sql.CDC_DAILY_OP_SUMMARY),
    (cdc_reports.change_archive_key, sql.CHANGE_ARCHIVE_KEY),
    (cdc_reports.cdc_late_arrivals, sql.CDC_LATE_ARRIVALS),
    (cdc_reports.cdc_publish_lag_quantiles, sql.CDC_PUBLISH_LAG_QUANTILES),
    (cdc_reports.cdc_redelivery_report, sql.CDC_REDELIVERY_REPORT),
    (cdc_reports.accounts_current_state_rows, sql.ACCOUNTS_CURRENT_STATE),
    (cdc_reports.transfers_state_as_of, sql.TRANSFERS_STATE_AS_OF),
    (cdc_reports.cdc_row_history, sql.CDC_ROW_HISTORY),
    (cdc_reports.change_field_inventory, sql.CHANGE_FIELD_INVENTORY),
    (cdc_reports.change_message_decode, sql.CHANGE_MESSAGE_DECODE),
    (cdc_reports.cdc_transaction_spread, sql.CDC_TRANSACTION_SPREAD),
    (cdc_reports.change_reject_quarantine, sql.CHANGE_REJECT_QUARANTINE),
    (cdc_reports.changelog_rows, sql.CHANGELOG_ROWS),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_reports_match_expected_sql(spark, data_root, query, expected_sql, scale):
    root = os.path.join(data_root, scale)
    assert_same(query(spark, root), expected_sql, root)
