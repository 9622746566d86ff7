"""SQL routines so ad hoc SQL can call the measures and parameterised reports.

``register_routines`` publishes the denormalised movements as a view and
defines two scalar SQL functions (``total_cost``, ``months_to_expiry``) and
two table functions (``category_period``, ``expiring_products``). They are SQL
bodies, so Catalyst inlines them like any other expression; nothing runs in
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.views import publish_view

TOTAL_COST_FN = """
CREATE OR REPLACE TEMPORARY FUNCTION total_cost(quantity DECIMAL(12,2), storage_cost DECIMAL(12,2))
RETURNS DECIMAL(14,2)
RETURN CAST(ROUND(COALESCE(quantity, 0) * COALESCE(storage_cost, 0), 2) AS DECIMAL(14,2))"""

MONTHS_TO_EXPIRY_FN = """
CREATE OR REPLACE TEMPORARY FUNCTION months_to_expiry(expires_at TIMESTAMP_NTZ, as_of TIMESTAMP_NTZ)
RETURNS INT
RETURN CASE WHEN expires_at IS NULL THEN NULL ELSE CAST(
    (CASE WHEN expires_at >= as_of THEN 1 ELSE -1 END) * (
        (YEAR(GREATEST(expires_at, as_of)) * 12 + MONTH(GREATEST(expires_at, as_of)))
      - (YEAR(LEAST(expires_at, as_of)) * 12 + MONTH(LEAST(expires_at, as_of)))
      - CASE WHEN DAY(GREATEST(expires_at, as_of)) * 86400 + HOUR(GREATEST(expires_at, as_of)) * 3600
                  + MINUTE(GREATEST(expires_at, as_of)) * 60 + SECOND(GREATEST(expires_at, as_of))
                < DAY(LEAST(expires_at, as_of)) * 86400 + HOUR(LEAST(expires_at, as_of)) * 3600
                  + MINUTE(LEAST(expires_at, as_of)) * 60 + SECOND(LEAST(expires_at, as_of))
             THEN 1 ELSE 0 END) AS INT) END"""

CATEGORY_PERIOD_FN = """
CREATE OR REPLACE TEMPORARY FUNCTION category_period(p_start DATE, p_end DATE)
RETURNS TABLE (category STRING, movements BIGINT, units DECIMAL(22,2), total_cost DECIMAL(24,2))
RETURN SELECT category, COUNT(*), CAST(SUM(quantity) AS DECIMAL(22,2)),
              CAST(SUM(total_cost(quantity, storage_cost)) AS DECIMAL(24,2))
       FROM {view}
       WHERE moved_at BETWEEN CAST(p_start AS TIMESTAMP_NTZ) AND CAST(p_end AS TIMESTAMP_NTZ)
       GROUP BY category"""

EXPIRING_FN = """
CREATE OR REPLACE TEMPORARY FUNCTION expiring_products(as_of DATE, days INT)
RETURNS TABLE (product STRING, stock BIGINT, avg_cost DECIMAL(16,6), first_expiry TIMESTAMP_NTZ)
RETURN SELECT product, COUNT(*), AVG(storage_cost), MIN(expires_at)
       FROM {view}
       WHERE perishable AND expires_at <= CAST(DATE_ADD(as_of, days) AS TIMESTAMP_NTZ)
       GROUP BY product"""


def register_routines(spark: SparkSession, movements: DataFrame, view: str = "movements_view") -> None:
    """Publish ``movements`` under ``view`` and define the four routines on it."""
    publish_view(movements, view)
    for statement in (TOTAL_COST_FN, MONTHS_TO_EXPIRY_FN, CATEGORY_PERIOD_FN, EXPIRING_FN):
        spark.sql(statement.format(view=view))
