"""Column names, declared widths and output schemas."""

from __future__ import annotations

# Staged movement columns in file order, with their declared widths in
# characters (the width of each text column of the staging table).
MOVEMENT_WIDTHS = {
    "movement_id": 20,
    "moved_at": 50,
    "warehouse": 150,
    "province": 100,
    "product": 200,
    "category": 150,
    "perishable": 10,
    "state": 150,
    "quantity": 50,
    "storage_cost": 50,
    "expires_at": 50,
}
MOVEMENT_COLUMNS = list(MOVEMENT_WIDTHS)

# Staged geography columns in file order, with their declared widths.
GEOGRAPHY_WIDTHS = {
    "department_id": 5,
    "department_name": 100,
    "municipality_id": 10,
    "municipality_name": 100,
    "kind": 50,
    "longitude": 20,
    "latitude": 20,
}
GEOGRAPHY_COLUMNS = list(GEOGRAPHY_WIDTHS)

MOVEMENT_STAGING_DDL = "source_file string, line_no bigint, received_at timestamp_ntz, " + ", ".join(
    f"{c} string" for c in MOVEMENT_COLUMNS
)
GEOGRAPHY_STAGING_DDL = "source_file string, line_no bigint, " + ", ".join(
    f"{c} string" for c in GEOGRAPHY_COLUMNS
)

FACT_DDL = (
    "movement_id bigint, moved_at timestamp_ntz, warehouse_id int, product_id int, "
    "state_id int, quantity decimal(12,2), storage_cost decimal(12,2), expires_at timestamp_ntz"
)
FACT_COLUMNS = [c.split()[0] for c in FACT_DDL.split(", ")]

MOVEMENT_REPORT_COLUMNS = [
    "movement_id",
    "moved_at",
    "warehouse",
    "province",
    "product",
    "category",
    "perishable",
    "state",
    "quantity",
    "storage_cost",
    "expires_at",
]

DEPARTMENT_DDL = "department_id string, name string"
MUNICIPALITY_DDL = (
    "municipality_id string, department_id string, name string, kind string, "
    "longitude string, latitude string"
)
MONTHLY_SUMMARY_DDL = "month date, total_mov int, total_cost decimal(16,2)"
