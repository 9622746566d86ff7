"""Every inventory job against an independent SQL statement run in DuckDB."""

import pytest

from ledgerline import catalog as C
from ledgerline.operators.checks import IntegrityError
from ledgerline.plans import inventory_sql as Q
from tests.compare import assert_same, duck, rows_of, sql_rows

CASES = {
    "table_scan": (C.table_scan, Q.TABLE_SCAN_SQL),
    "agg_row_count": (C.agg_row_count, Q.ROW_COUNT_SQL),
    "clean_empty_to_null": (C.clean_empty_to_null, Q.EMPTY_DATES_SQL),
    "clean_trim_default": (C.clean_trim_default, Q.TRIMMED_WAREHOUSE_SQL),
    "clean_flag": (C.clean_flag, Q.PERISHABLE_FLAG_SQL),
    "clean_id": (C.clean_id, Q.MOVEMENT_ID_SQL),
    "clean_decimal": (C.clean_decimal, Q.AMOUNTS_SQL),
    "clean_required_timestamp": (C.clean_required_timestamp, Q.MOVEMENT_TIME_SQL),
    "clean_optional_timestamp": (C.clean_optional_timestamp, Q.EXPIRY_TIME_SQL),
    "filter_non_blank": (C.filter_non_blank, Q.WITH_PRODUCT_SQL),
    "check_unique": (C.check_unique, Q.REPEATED_IDS_SQL),
    "check_domain": (C.check_domain, Q.DOMAIN_VIOLATIONS_SQL),
    "distinct_rows": (C.distinct_rows, Q.FIRST_PAIRS_SQL),
    "dim_province": (C.dim_province, Q.DIM_PROVINCE_SQL),
    "dim_warehouse": (C.dim_warehouse, Q.DIM_WAREHOUSE_SQL),
    "dim_category": (C.dim_category, Q.DIM_CATEGORY_SQL),
    "dim_product": (C.dim_product, Q.DIM_PRODUCT_SQL),
    "dim_state": (C.dim_state, Q.DIM_STATE_SQL),
    "fact_movement": (C.fact_movement, Q.FACT_MOVEMENT_SQL),
    "fact_rejects": (C.fact_rejects, Q.FACT_REJECTS_SQL),
    "reject_reasons_summary": (C.reject_reasons_summary, Q.REJECT_REASONS_SQL),
    "dimension_conflicts": (C.dimension_conflicts, Q.DIMENSION_CONFLICTS_SQL),
    "derive_month": (C.derive_month, Q.MONTH_SQL),
    "derive_total_cost": (C.derive_total_cost, Q.TOTAL_COST_SQL),
    "derive_months_to_expiry": (C.derive_months_to_expiry, Q.MONTHS_TO_EXPIRY_SQL),
    "filter_not_null": (C.filter_not_null, Q.NOT_NULL_EXPIRY_SQL),
    "filter_date_range": (C.filter_date_range, Q.DATE_RANGE_SQL),
    "filter_expiry_horizon": (C.filter_expiry_horizon, Q.EXPIRY_HORIZON_SQL),
    "filter_trailing_month": (C.filter_trailing_month, Q.TRAILING_MONTH_SQL),
    "expiry_order_violations": (C.expiry_order_violations, Q.EXPIRY_ORDER_SQL),
    "join_key_lookup": (C.join_key_lookup, Q.KEY_LOOKUP_SQL),
    "join_partial_key": (C.join_partial_key, Q.PARTIAL_KEY_SQL),
    "join_optional_lookup": (C.join_optional_lookup, Q.OPTIONAL_LOOKUP_SQL),
    "join_snowflake": (C.join_snowflake, Q.SNOWFLAKE_SQL),
    "report_movements": (C.report_movements, Q.MOVEMENT_REPORT_SQL),
    "report_category_totals": (C.report_category_totals, Q.CATEGORY_TOTALS_SQL),
    "report_expiring": (C.report_expiring, Q.EXPIRING_SQL),
    "report_expiry_detail": (C.report_expiry_detail, Q.EXPIRY_DETAIL_SQL),
    "report_load_summary": (C.report_load_summary, Q.LOAD_SUMMARY_SQL),
    "agg_count_sum": (C.agg_count_sum, Q.WAREHOUSE_TOTALS_SQL),
    "agg_avg_min": (C.agg_avg_min, Q.PRODUCT_COST_SQL),
    "agg_by_month": (C.agg_by_month, Q.MONTH_TOTALS_SQL),
    "province_category_totals": (C.province_category_totals, Q.PROVINCE_CATEGORY_SQL),
    "state_totals": (C.state_totals, Q.STATE_TOTALS_SQL),
    "category_month_totals": (C.category_month_totals, Q.CATEGORY_MONTH_SQL),
    "check_foreign_key": (C.check_foreign_key, Q.MISSING_FACT_SQL),
    "movement_cube": (C.movement_cube, Q.MOVEMENT_CUBE_SQL),
    "product_abc_classes": (C.product_abc_classes, Q.PRODUCT_CLASSES_SQL),
    "ignored_resends": (C.ignored_resends, Q.IGNORED_RESENDS_SQL),
    "monthly_summary_audit": (C.monthly_summary_audit, Q.SUMMARY_AUDIT_SQL),
    "movements_exact_product": (C.movements_exact_product, Q.EXACT_PRODUCT_SQL),
    "stock_by_lot": (C.stock_by_lot, Q.STOCK_SQL),
    "month_completeness": (C.month_completeness, Q.COMPLETENESS_SQL),
    "resent_files": (C.resent_files, Q.RESENT_FILES_SQL),
    "staging_profile": (C.staging_profile, Q.PROFILE_SQL),
}

ORDERED = {
    "report_category_period": (C.report_category_period, Q.CATEGORY_PERIOD_SQL),
    "sort_by_measure": (C.sort_by_measure, Q.SORTED_CATEGORY_TOTALS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


STRICT = {"dim_warehouse": "warehouse_province", "dim_product": "product_flag"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, con, name):
    job, sql = CASES[name]
    if name in STRICT:
        conflicts = [r for r in sql_rows(con, Q.DIMENSION_CONFLICTS_SQL) if r[0] == STRICT[name]]
        if conflicts:
            # a warehouse in two provinces or a pair with both flags refuses the job
            with pytest.raises(IntegrityError):
                job(spark, folder)
            return
    assert_same(rows_of(job(spark, folder)), sql_rows(con, sql))


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_sql_in_order(spark, folder, con, name):
    job, sql = ORDERED[name]
    assert_same(rows_of(job(spark, folder)), sql_rows(con, sql), ordered=True)
