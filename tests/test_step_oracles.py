"""Each single load step agrees with its plain SQL statement."""

import pytest

from spendflow.plans import steps as s
from tests.oracle import assert_same_rows

CASES = {
    "table_scan": (s.table_scan, s.TABLE_SCAN_SQL),
    "partitioned_table_create": (s.partitioned_table_create, s.PARTITIONED_TABLE_CREATE_SQL),
    "project": (s.project, s.PROJECT_SQL),
    "project_rename": (s.project_rename, s.PROJECT_RENAME_SQL),
    "rename_in_place": (s.rename_in_place, s.RENAME_IN_PLACE_SQL),
    "trim_strings": (s.trim_strings_step, s.TRIM_STRINGS_SQL),
    "conform_layout": (s.conform_layout, s.CONFORM_LAYOUT_SQL),
    "positive_amount": (s.positive_amount_step, s.POSITIVE_AMOUNT_SQL),
    "card_present": (s.card_present_step, s.CARD_PRESENT_SQL),
    "filter_any": (s.filter_any, s.FILTER_ANY_SQL),
    "filter_all": (s.filter_all, s.FILTER_ALL_SQL),
    "group_customer_month": (s.group_customer_month, s.GROUP_CUSTOMER_MONTH_SQL),
    "group_by_load": (s.group_by_load, s.GROUP_BY_LOAD_SQL),
    "sum_money": (s.sum_money_step, s.SUM_MONEY_SQL),
    "sum_wide": (s.sum_wide_step, s.SUM_WIDE_SQL),
    "count_rows": (s.count_rows_step, s.COUNT_ROWS_SQL),
    "count_present": (s.count_present_step, s.COUNT_PRESENT_SQL),
    "load_stamp": (s.load_stamp_step, s.LOAD_STAMP_SQL),
    "month_key": (s.month_key_step, s.MONTH_KEY_SQL),
    "age_days365": (s.age_days365_step, s.AGE_DAYS365_SQL),
    "age_calendar": (s.age_calendar_step, s.AGE_CALENDAR_SQL),
    "casts": (s.casts, s.CASTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)
