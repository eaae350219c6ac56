"""Publishing the reports to SQL users as named views.

Views are lazy plans over the stored tables, so every query against them reads
the tables as they are at that moment: a daily refresh needs no copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CURRENT_VIEWS = [
    "ticket_monthly_kpis", "ticket_quarterly_kpis", "manual_entry_by_user",
    "manual_entry_semiannual", "invoice_monthly", "combined_monthly", "combined_monthly_wide",
    "combined_monthly_by_buyer", "combined_monthly_by_buyer_wide",
]
LEGACY_VIEWS = [
    "latest_tickets", "ticket_turnaround_by_supplier", "ticket_turnaround_by_buyer",
    "ticket_turnaround_by_pair", "ticket_turnaround_supplier_monthly",
    "ticket_turnaround_buyer_monthly", "supplier_names", "buyer_names",
    "ticket_turnaround_by_supplier_named", "ticket_turnaround_by_buyer_named",
    "ticket_turnaround_by_pair_named", "ticket_turnaround_supplier_monthly_named",
    "ticket_turnaround_buyer_monthly_named", "latest_invoice_statuses",
    "invoice_turnaround_monthly", "invoice_supplier_names", "invoice_turnaround_monthly_named",
]


def publish_views(spark: SparkSession, tables_dir: str, global_views: bool = False) -> list[str]:
    """Register every report as a temporary view named after it; returns the names."""
    from fieldbill import jobs

    names = CURRENT_VIEWS + LEGACY_VIEWS
    for name in names:
        df = getattr(jobs, name)(spark, tables_dir)
        if global_views:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One SQL statement over the published views: each view's row count."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names]
    return spark.sql("\nUNION ALL\n".join(parts))
