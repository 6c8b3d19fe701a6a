"""Reports and quality checks agree with their plain SQL statements."""

import pytest

from spendflow.plans import quality as q
from spendflow.plans import reports as r
from tests.oracle import assert_same_rows

CASES = {
    "category_month_spend": (r.run_category_month_spend, r.CATEGORY_MONTH_SPEND_SQL),
    "merchant_month_spend": (r.run_merchant_month_spend, r.MERCHANT_MONTH_SPEND_SQL),
    "state_month_spend": (r.run_state_month_spend, r.STATE_MONTH_SPEND_SQL),
    "gender_age_band_spend": (r.run_gender_age_band_spend, r.GENDER_AGE_BAND_SPEND_SQL),
    "hourly_spend_profile": (r.run_hourly_spend_profile, r.HOURLY_SPEND_PROFILE_SQL),
    "monthly_totals": (r.run_monthly_totals, r.MONTHLY_TOTALS_SQL),
    "spend_rollup": (r.run_spend_rollup, r.SPEND_ROLLUP_SQL),
    "card_category_pivot": (r.run_card_category_pivot, r.CARD_CATEGORY_PIVOT_SQL),
    "top_cards_per_month": (r.run_top_cards_per_month, r.TOP_CARDS_PER_MONTH_SQL),
    "card_month_over_month": (r.run_card_month_over_month, r.CARD_MONTH_OVER_MONTH_SQL),
    "card_cumulative_spend": (r.run_card_cumulative_spend, r.CARD_CUMULATIVE_SPEND_SQL),
    "cardholder_lifetime": (r.run_cardholder_lifetime, r.CARDHOLDER_LIFETIME_SQL),
    "hot_card_share": (r.run_hot_card_share, r.HOT_CARD_SHARE_SQL),
    "card_cohort_retention": (r.run_card_cohort_retention, r.CARD_COHORT_RETENTION_SQL),
    "age_rule_disagreement": (r.run_age_rule_disagreement, r.AGE_RULE_DISAGREEMENT_SQL),
    "fraud_rate_by_category_month": (r.run_fraud_rate_by_category_month,
                                     r.FRAUD_RATE_BY_CATEGORY_MONTH_SQL),
    "fraud_in_curated_totals": (r.run_fraud_in_curated_totals, r.FRAUD_IN_CURATED_TOTALS_SQL),
    "filter_drop_reasons": (r.run_filter_drop_reasons, r.FILTER_DROP_REASONS_SQL),
    "layer_row_counts": (r.run_layer_row_counts, r.LAYER_ROW_COUNTS_SQL),
    "landing_field_profile": (q.run_landing_field_profile, q.LANDING_FIELD_PROFILE_SQL),
    "landing_parse_errors": (q.run_landing_parse_errors, q.LANDING_PARSE_ERRORS_SQL),
    "landing_file_reconciliation": (q.run_landing_file_reconciliation,
                                    q.LANDING_FILE_RECONCILIATION_SQL),
    "landing_exact_duplicates": (q.run_landing_exact_duplicates, q.LANDING_EXACT_DUPLICATES_SQL),
    "trans_num_conflicts": (q.run_trans_num_conflicts, q.TRANS_NUM_CONFLICTS_SQL),
    "card_number_checks": (q.run_card_number_checks, q.CARD_NUMBER_CHECKS_SQL),
    "card_identity_conflicts": (q.run_card_identity_conflicts, q.CARD_IDENTITY_CONFLICTS_SQL),
    "duplicate_spend_inflation": (q.run_duplicate_spend_inflation,
                                  q.DUPLICATE_SPEND_INFLATION_SQL),
    "summary_reconciliation": (q.run_summary_reconciliation, q.SUMMARY_RECONCILIATION_SQL),
    "load_lineage": (q.run_load_lineage, q.LOAD_LINEAGE_SQL),
    "file_month_impact": (q.run_file_month_impact, q.FILE_MONTH_IMPACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)
