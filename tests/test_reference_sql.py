"""Each feed job returns the rows its reference SQL states, over the small and the odd tables."""

import os

import pytest

from layerworks.plans import feeds
from layerworks.plans import reference_sql as ref
from tests.compare import assert_same_bag
from tests.conftest import data_root

CASES = {
    "scan_parquet": (feeds.scan_parquet, ref.SCAN_PARQUET_SQL),
    "business_columns": (feeds.business_columns, ref.BUSINESS_COLUMNS_SQL),
    "filter_null": (feeds.filter_null, ref.FILTER_NULL_SQL),
    "filter_negative_amount": (feeds.filter_negative_amount, ref.FILTER_NEGATIVE_AMOUNT_SQL),
    "filter_nonpositive_quantity": (feeds.filter_nonpositive_quantity, ref.FILTER_NONPOSITIVE_QUANTITY_SQL),
    "gold_customer_summary": (feeds.gold_customer_summary, ref.CUSTOMER_SUMMARY_SQL),
    "gold_product_summary": (feeds.gold_product_summary, ref.PRODUCT_SUMMARY_SQL),
    "overwrite_enforce": (feeds.overwrite_enforce_job, ref.PRODUCT_SUMMARY_SQL),
    "customer_sales_join": (feeds.customer_sales_join, ref.CUSTOMER_SALES_PAIRS_SQL),
    "unmatched_sales": (feeds.unmatched_sales, ref.UNMATCHED_SALES_SQL),
    "validate_sales": (feeds.validate_sales, ref.VALIDATE_SALES_SQL),
    "sales_score": (feeds.sales_score, ref.SALES_SCORE_SQL),
    "late_order_lines": (feeds.late_order_lines, ref.LATE_ORDER_LINES_SQL),
    "row_count": (feeds.row_count, ref.ROW_COUNT_SQL),
    "null_counts": (feeds.null_counts, ref.NULL_COUNTS_SQL),
    "duplicate_groups": (feeds.duplicate_groups, ref.DUPLICATE_GROUPS_SQL),
    "generic_score": (feeds.generic_score, ref.GENERIC_SCORE_SQL),
    "bronze_quality": (feeds.bronze_quality, ref.BRONZE_QUALITY_SQL),
    "duplicate_rate_gate": (feeds.duplicate_rate_gate, ref.DUPLICATE_RATE_GATE_SQL),
    "null_rate_gate": (feeds.null_rate_gate, ref.NULL_RATE_GATE_SQL),
    "silver_quality": (feeds.silver_quality, ref.SILVER_QUALITY_SQL),
    "gold_quality": (feeds.gold_quality, ref.GOLD_QUALITY_SQL),
    "quality_report": (feeds.quality_report, ref.QUALITY_REPORT_SQL),
    "score_gate": (feeds.score_gate, ref.SCORE_GATE_SQL),
    "null_warnings": (feeds.null_warnings, ref.NULL_WARNINGS_SQL),
    "bronze_job": (feeds.bronze_job, ref.BRONZE_JOB_SQL),
    "medallion_run": (feeds.medallion_run, ref.MEDALLION_RUN_SQL),
    "medallion_rerun": (feeds.medallion_rerun, ref.MEDALLION_RERUN_SQL),
    "validate_generic": (feeds.validate_generic, ref.VALIDATE_GENERIC_SQL),
    "ingest_file_counts": (feeds.ingest_file_counts, ref.INGEST_FILE_COUNTS_SQL),
    "duplicate_rows_detail": (feeds.duplicate_rows_detail, ref.DUPLICATE_ROWS_DETAIL_SQL),
    "layer_reconciliation": (feeds.layer_reconciliation, ref.LAYER_RECONCILIATION_SQL),
    "latest_customers": (feeds.latest_customers, ref.LATEST_CUSTOMERS_SQL),
    "bronze_table_info": (feeds.bronze_table_info, ref.BRONZE_TABLE_INFO_SQL),
    "silver_table_stats": (feeds.silver_table_stats, ref.SILVER_TABLE_STATS_SQL),
    "small_file_report": (feeds.small_file_report, ref.SMALL_FILE_REPORT_SQL),
    "vacuum_table": (feeds.vacuum_table, ref.VACUUM_TABLE_SQL),
    "freshness_check": (feeds.freshness_check, ref.FRESHNESS_CHECK_SQL),
    "money_cast": (feeds.money_cast, ref.MONEY_CAST_SQL),
    "quantity_cast": (feeds.quantity_cast, ref.QUANTITY_CAST_SQL),
    "line_amount": (feeds.line_amount, ref.LINE_AMOUNT_SQL),
    "parse_date": (feeds.parse_date, ref.PARSE_DATE_SQL),
    "parse_timestamp": (feeds.parse_timestamp, ref.PARSE_TIMESTAMP_SQL),
    "upper_trim": (feeds.upper_trim, ref.UPPER_TRIM_SQL),
    "normalize_email": (feeds.normalize_email, ref.NORMALIZE_EMAIL_SQL),
    "phone_digits": (feeds.phone_digits, ref.PHONE_DIGITS_SQL),
    "default_country": (feeds.default_country, ref.DEFAULT_COUNTRY_SQL),
}


def _dirs():
    return [d for d in ("sf0.001", "odd")]


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    feeds_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(feeds_dir):
        feeds_dir = os.path.join(os.path.dirname(data_root()), folder)
    if not os.path.isdir(feeds_dir):
        pytest.skip(f"{folder} tables not present")
    job, sql = CASES[name]
    assert_same_bag(job(spark, feeds_dir), feeds_dir, sql)
