"""All reference SQL statements, by query name.

Each statement runs in DuckDB over views named like the operational tables and
states what the query of the same name returns. Queries whose answer is
approximate, or which publish or write data, have no statement here; their
tests use properties, round trips or brute force instead.
"""

from ..streaming import events_sql as E
from . import analysis_sql as A
from . import checks_sql as C
from . import filings_sql as P
from . import lakehouse_sql as L
from . import reports_sql as R
from . import warehouse_sql as W

_W = W.with_warehouse
WAREHOUSE_REFRESH_SQL = _W("\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {cte}"
    for table, cte in [("d_tiempo", "dim_date"), ("d_empresa", "dim_company"),
                       ("d_proveedor", "dim_supplier"), ("d_entidad_financiera", "dim_bank"),
                       ("d_personal", "dim_staff"), ("fact_compras", "fact_purchases"),
                       ("fact_bancarizacion", "fact_bank_payments"),
                       ("fact_control_fiscal_ventas", "fact_fiscal")]))

REFERENCE_SQL = {
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "lakehouse_refresh": L.LAKEHOUSE_REFRESH_SQL,
    "purchase_stream_to_bronze": E.DECODE_PURCHASE_EVENTS_SQL,
    "read_streamed_bronze": E.DECODE_PURCHASE_EVENTS_SQL,
    "streamed_purchases_upsert": E.STREAMED_PURCHASES_UPSERT_SQL,
    "dim_date": W.DIM_DATE_SQL,
    "dim_company": W.DIM_COMPANY_SQL,
    "dim_supplier": W.DIM_SUPPLIER_SQL,
    "dim_account": W.DIM_ACCOUNT_SQL,
    "dim_bank": W.DIM_BANK_SQL,
    "dim_staff": W.DIM_STAFF_SQL,
    "tracking_month_parse": C.TRACKING_MONTH_PARSE_SQL,
    "filing_status": C.FILING_STATUS_SQL,
    "bank_tax_id_match": W.BANK_TAX_ID_MATCH_SQL,
    "fact_purchases": W.FACT_PURCHASES_SQL,
    "fact_bank_payments": W.FACT_BANK_PAYMENTS_SQL,
    "fiscal_monthly": W.FISCAL_MONTHLY_SQL,
    "sales_daily": W.SALES_DAILY_SQL,
    "fact_fiscal": W.FACT_FISCAL_SQL,
    "report_purchases": R.REPORT_PURCHASES_SQL,
    "report_bank_payments": R.REPORT_BANK_PAYMENTS_SQL,
    "report_fiscal_ledger": R.REPORT_FISCAL_LEDGER_SQL,
    "silver_purchases": L.SILVER_PURCHASES_SQL,
    "silver_bank_payments": L.SILVER_BANK_PAYMENTS_SQL,
    "silver_tracking": L.SILVER_TRACKING_SQL,
    "silver_companies": L.SILVER_COMPANIES_SQL,
    "gold_purchases_by_supplier": L.GOLD_PURCHASES_BY_SUPPLIER_SQL,
    "gold_payments_by_bank": L.GOLD_PAYMENTS_BY_BANK_SQL,
    "gold_fiscal_by_company_month": L.GOLD_FISCAL_BY_COMPANY_MONTH_SQL,
    "decode_purchase_events": E.DECODE_PURCHASE_EVENTS_SQL,
    "purchase_events_quarantine": E.PURCHASE_EVENTS_QUARANTINE_SQL,
    "late_purchase_events": E.LATE_PURCHASE_EVENTS_SQL,
    "purchase_events_by_hour": E.PURCHASE_EVENTS_BY_HOUR_SQL,
    "dq_duplicate_keys": C.DQ_DUPLICATE_KEYS_SQL,
    "dq_orphan_keys": C.DQ_ORPHAN_KEYS_SQL,
    "dq_required_fields": C.DQ_REQUIRED_FIELDS_SQL,
    "dq_dropped_tracking_records": C.DQ_DROPPED_TRACKING_RECORDS_SQL,
    "dq_dropped_purchases": C.DQ_DROPPED_PURCHASES_SQL,
    "dq_shared_bank_tax_ids": C.DQ_SHARED_BANK_TAX_IDS_SQL,
    "dq_unmatched_bank_payments": C.DQ_UNMATCHED_BANK_PAYMENTS_SQL,
    "dq_supplier_spelling_variants": C.DQ_SUPPLIER_SPELLING_VARIANTS_SQL,
    "dq_companies_sharing_name": C.DQ_COMPANIES_SHARING_NAME_SQL,
    "dq_vat_credit_mismatch": C.DQ_VAT_CREDIT_MISMATCH_SQL,
    "dq_unknown_points_of_sale": C.DQ_UNKNOWN_POINTS_OF_SALE_SQL,
    "dq_repeated_supplier_invoices": C.DQ_REPEATED_SUPPLIER_INVOICES_SQL,
    "reconcile_gold_to_silver": L.RECONCILE_GOLD_TO_SILVER_SQL,
    "reconcile_facts_to_sources": C.RECONCILE_FACTS_TO_SOURCES_SQL,
    "tracking_vs_sales_reconciliation": C.TRACKING_VS_SALES_RECONCILIATION_SQL,
    "tracking_vs_purchases_reconciliation": C.TRACKING_VS_PURCHASES_RECONCILIATION_SQL,
    "purchases_rollup_by_period": A.PURCHASES_ROLLUP_BY_PERIOD_SQL,
    "cumulative_vat_credit": A.CUMULATIVE_VAT_CREDIT_SQL,
    "sales_by_company_month": A.SALES_BY_COMPANY_MONTH_SQL,
    "monthly_vat_position": A.MONTHLY_VAT_POSITION_SQL,
    "bank_threshold_compliance": A.BANK_THRESHOLD_COMPLIANCE_SQL,
    "payments_by_bank_month": A.PAYMENTS_BY_BANK_MONTH_SQL,
    "excluded_payments_by_bank": A.EXCLUDED_PAYMENTS_BY_BANK_SQL,
    "top_suppliers_by_company": A.TOP_SUPPLIERS_BY_COMPANY_SQL,
    "purchase_excise_exempt_by_supplier": A.PURCHASE_EXCISE_EXEMPT_BY_SUPPLIER_SQL,
    "fiscal_ledger_by_company_month": A.FISCAL_LEDGER_BY_COMPANY_MONTH_SQL,
    "staff_filing_load": A.STAFF_FILING_LOAD_SQL,
    "filing_status_summary": A.FILING_STATUS_SUMMARY_SQL,
    "company_activity_mix": A.COMPANY_ACTIVITY_MIX_SQL,
    "large_purchase_bank_coverage": A.LARGE_PURCHASE_BANK_COVERAGE_SQL,
    "tracking_filing_gaps": A.TRACKING_FILING_GAPS_SQL,
    "account_tree_totals": A.ACCOUNT_TREE_TOTALS_SQL,
    "payroll_by_month": A.PAYROLL_BY_MONTH_SQL,
    "fiscal_year_totals": P.FISCAL_YEAR_TOTALS_SQL,
    "monthly_purchase_books": P.MONTHLY_PURCHASE_BOOKS_SQL,
    "vat_credit_by_account": A.VAT_CREDIT_BY_ACCOUNT_SQL,
}
