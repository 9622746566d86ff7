"""Plain SQL statements of the inventory results, for cross-checking.

They state each result over the raw ``movement_rows`` table in portable SQL
(DuckDB dialect), one row-at-a-time rule per column and whole-table window
functions, with no regard for scale. The tests run them in DuckDB and compare
with the DataFrame jobs. Names compare as ``lower(strip_accents(trim(x)))``,
which equals the case- and accent-blind collation on the names these tables
hold.
"""

from ledgerline.schemas import GEOGRAPHY_WIDTHS, MOVEMENT_WIDTHS

# Shared steps: source order, trimmed spellings, dimensions, typed rows,
# classification with reject reasons, and the fact.
INVENTORY_CTES = r"""
WITH staged AS (
    SELECT m.*,
        row_number() OVER (ORDER BY received_at, source_file, line_no) AS ord,
        trim(warehouse, ' ') AS wh, trim(province, ' ') AS prov,
        trim(product, ' ') AS prod, trim(category, ' ') AS cat, trim(state, ' ') AS st,
        coalesce(lower(trim(perishable, ' ')) = 'true', false) AS flag
    FROM movement_rows m
),
prov_m AS (
    SELECT lower(strip_accents(prov)) AS k, arg_min(prov, ord) AS name, min(ord) AS fs
    FROM staged WHERE prov <> '' GROUP BY 1
),
cat_m AS (
    SELECT lower(strip_accents(cat)) AS k, arg_min(cat, ord) AS name, min(ord) AS fs
    FROM staged WHERE cat <> '' GROUP BY 1
),
st_m AS (
    SELECT lower(strip_accents(st)) AS k, arg_min(st, ord) AS name, min(ord) AS fs
    FROM staged WHERE st <> '' GROUP BY 1
),
wh_m AS (
    SELECT lower(strip_accents(s.wh)) AS k, arg_min(s.wh, s.ord) AS name, min(s.ord) AS fs,
        arg_min(p.name, s.ord) AS province, count(DISTINCT p.k) AS variants
    FROM staged s JOIN prov_m p ON lower(strip_accents(s.prov)) = p.k
    WHERE s.wh <> '' GROUP BY 1
),
pr_m AS (
    SELECT lower(strip_accents(s.prod)) AS k, c.k AS ck, arg_min(s.prod, s.ord) AS name,
        min(s.ord) AS fs, arg_min(c.name, s.ord) AS category, arg_min(s.flag, s.ord) AS perishable,
        count(DISTINCT s.flag) AS variants
    FROM staged s JOIN cat_m c ON lower(strip_accents(s.cat)) = c.k
    WHERE s.prod <> '' GROUP BY 1, 2
),
dim_province AS (SELECT CAST(row_number() OVER (ORDER BY fs, name) AS INTEGER) AS province_id, * FROM prov_m),
dim_category AS (SELECT CAST(row_number() OVER (ORDER BY fs, name) AS INTEGER) AS category_id, * FROM cat_m),
dim_state AS (SELECT CAST(row_number() OVER (ORDER BY fs, name) AS INTEGER) AS state_id, * FROM st_m),
dim_warehouse AS (SELECT CAST(row_number() OVER (ORDER BY fs, name) AS INTEGER) AS warehouse_id, * FROM wh_m),
dim_product AS (SELECT CAST(row_number() OVER (ORDER BY fs, name) AS INTEGER) AS product_id, * FROM pr_m),
product_by_name AS (SELECT k, arg_min(product_id, fs) AS product_id FROM dim_product GROUP BY k),
parsed AS (
    SELECT s.*,
        trim(s.movement_id, ' ') AS id_t,
        trim(s.moved_at, ' ') AS mv_t,
        trim(s.expires_at, ' ') AS ex_t,
        trim(replace(s.quantity, ',', '.'), ' ') AS q_t,
        trim(replace(s.storage_cost, ',', '.'), ' ') AS c_t,
        string_split_regex(trim(s.moved_at, ' '), '[- :]') AS mv_p,
        string_split_regex(trim(s.expires_at, ' '), '[- :]') AS ex_p
    FROM staged s
),
typed AS (
    SELECT p.source_file, p.line_no, p.ord, p.movement_id AS raw_movement_id,
        CASE WHEN regexp_full_match(id_t, '[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS movement_id,
        CASE WHEN p.moved_at IS NULL OR p.moved_at = '' THEN TIMESTAMP '1900-01-01 00:00:00'
             WHEN regexp_full_match(mv_t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?')
                  AND CAST(coalesce(mv_p[4], '0') AS INT) < 24 AND CAST(coalesce(mv_p[5], '0') AS INT) < 60
                  AND CAST(coalesce(mv_p[6], '0') AS INT) < 60
             THEN TRY_CAST(printf('%s-%s-%s %s:%s:%s', mv_p[1], lpad(mv_p[2], 2, '0'), lpad(mv_p[3], 2, '0'),
                  lpad(coalesce(mv_p[4], '0'), 2, '0'), lpad(coalesce(mv_p[5], '0'), 2, '0'),
                  lpad(coalesce(mv_p[6], '0'), 2, '0')) AS TIMESTAMP) END AS moved_at,
        CASE WHEN regexp_full_match(ex_t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?')
                  AND CAST(coalesce(ex_p[4], '0') AS INT) < 24 AND CAST(coalesce(ex_p[5], '0') AS INT) < 60
                  AND CAST(coalesce(ex_p[6], '0') AS INT) < 60
             THEN TRY_CAST(printf('%s-%s-%s %s:%s:%s', ex_p[1], lpad(ex_p[2], 2, '0'), lpad(ex_p[3], 2, '0'),
                  lpad(coalesce(ex_p[4], '0'), 2, '0'), lpad(coalesce(ex_p[5], '0'), 2, '0'),
                  lpad(coalesce(ex_p[6], '0'), 2, '0')) AS TIMESTAMP) END AS expires_at,
        CASE WHEN regexp_full_match(q_t, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN round(TRY_CAST(regexp_replace(q_t, '(\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(38,3)), 2) END AS q_v,
        CASE WHEN regexp_full_match(c_t, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN round(TRY_CAST(regexp_replace(c_t, '(\.[0-9]{3})[0-9]+$', '\1') AS DECIMAL(38,3)), 2) END AS c_v,
        coalesce(q_t <> '', false) AS q_present,
        coalesce(c_t <> '', false) AS c_present,
        p.moved_at AS mv_raw,
        w.warehouse_id, pb.product_id, ds.state_id
    FROM parsed p
    LEFT JOIN dim_warehouse w ON lower(strip_accents(p.wh)) = w.k AND p.wh <> ''
    LEFT JOIN product_by_name pb ON lower(strip_accents(p.prod)) = pb.k AND p.prod <> ''
    LEFT JOIN dim_state ds ON lower(strip_accents(p.st)) = ds.k AND p.st <> ''
),
checked AS (
    SELECT *,
        CASE WHEN q_v IS NOT NULL AND abs(q_v) < 10000000000 THEN CAST(q_v AS DECIMAL(12,2)) END AS quantity,
        CASE WHEN c_v IS NOT NULL AND abs(c_v) < 10000000000 THEN CAST(c_v AS DECIMAL(12,2)) END AS storage_cost
    FROM typed
),
tested AS (
    SELECT *,
        CASE WHEN movement_id IS NULL THEN 'bad_id'
             WHEN moved_at IS NULL THEN 'bad_date'
             WHEN warehouse_id IS NULL THEN 'no_warehouse'
             WHEN product_id IS NULL THEN 'no_product'
             WHEN (q_present AND quantity IS NULL) OR (c_present AND storage_cost IS NULL) THEN 'bad_amount'
        END AS test_reason
    FROM checked
),
classified AS (
    SELECT *,
        coalesce(test_reason, CASE WHEN ord <> min(CASE WHEN test_reason IS NULL THEN ord END)
                 OVER (PARTITION BY movement_id) THEN 'duplicate' END) AS reason
    FROM tested
),
fact_movement AS (
    SELECT movement_id, moved_at, warehouse_id, product_id, state_id, quantity, storage_cost, expires_at
    FROM classified WHERE reason IS NULL
),
fact_rejects AS (
    SELECT source_file, line_no, raw_movement_id, reason FROM classified WHERE reason IS NOT NULL
),
movements AS (
    SELECT f.movement_id, f.moved_at, w.name AS warehouse, w.province, p.name AS product, p.category,
        p.perishable, s.name AS state, f.quantity, f.storage_cost, f.expires_at,
        CAST(round(coalesce(f.quantity, 0) * coalesce(f.storage_cost, 0), 2) AS DECIMAL(14,2)) AS total_cost
    FROM fact_movement f
    JOIN dim_warehouse w USING (warehouse_id)
    JOIN dim_product p USING (product_id)
    LEFT JOIN dim_state s USING (state_id)
)
"""

FACT_MOVEMENT_SQL = INVENTORY_CTES + "SELECT * FROM fact_movement"

FACT_REJECTS_SQL = INVENTORY_CTES + "SELECT * FROM fact_rejects"

DIM_PROVINCE_SQL = INVENTORY_CTES + "SELECT province_id, name FROM dim_province"
DIM_WAREHOUSE_SQL = INVENTORY_CTES + "SELECT warehouse_id, name, province FROM dim_warehouse"
DIM_CATEGORY_SQL = INVENTORY_CTES + "SELECT category_id, name FROM dim_category"
DIM_PRODUCT_SQL = INVENTORY_CTES + "SELECT product_id, name, category, perishable FROM dim_product"
DIM_STATE_SQL = INVENTORY_CTES + "SELECT state_id, name FROM dim_state"

MOVEMENT_REPORT_SQL = INVENTORY_CTES + """
SELECT movement_id, moved_at, warehouse, province, product, category, perishable, state,
       quantity, storage_cost, expires_at
FROM movements"""

CATEGORY_PERIOD_SQL = INVENTORY_CTES + """
SELECT category, count(*) AS movements, CAST(sum(quantity) AS DECIMAL(22,2)) AS units,
       CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM movements
WHERE moved_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
GROUP BY category ORDER BY total_cost DESC, category"""

# -- staged rows ---------------------------------------------------------------

TABLE_SCAN_SQL = "SELECT * FROM movement_rows"

ROW_COUNT_SQL = "SELECT 'staging loaded' AS step, count(*) AS rows FROM movement_rows"

EMPTY_DATES_SQL = """
SELECT source_file, line_no, nullif(moved_at, '') AS moved_at, nullif(expires_at, '') AS expires_at
FROM movement_rows"""

TRIMMED_WAREHOUSE_SQL = """
SELECT source_file, line_no, trim(coalesce(warehouse, 'SIN_ALMACEN'), ' ') AS warehouse FROM movement_rows"""

PERISHABLE_FLAG_SQL = """
SELECT source_file, line_no, coalesce(lower(trim(perishable, ' ')) = 'true', false) AS perishable
FROM movement_rows"""

MOVEMENT_ID_SQL = INVENTORY_CTES + "SELECT source_file, line_no, movement_id FROM typed"

AMOUNTS_SQL = INVENTORY_CTES + "SELECT source_file, line_no, quantity, storage_cost FROM checked"

MOVEMENT_TIME_SQL = INVENTORY_CTES + "SELECT source_file, line_no, moved_at FROM typed"

EXPIRY_TIME_SQL = INVENTORY_CTES + "SELECT source_file, line_no, expires_at FROM typed"

WITH_PRODUCT_SQL = "SELECT source_file, line_no, product FROM movement_rows WHERE trim(product, ' ') <> ''"

REPEATED_IDS_SQL = INVENTORY_CTES + """
SELECT movement_id, count(*) AS occurrences FROM typed
WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING count(*) > 1"""

FIRST_PAIRS_SQL = INVENTORY_CTES + """
SELECT arg_min(wh, ord) AS warehouse, arg_min(prov, ord) AS province
FROM staged WHERE wh <> '' AND prov <> ''
GROUP BY lower(strip_accents(wh)), lower(strip_accents(prov))"""

REJECT_REASONS_SQL = INVENTORY_CTES + "SELECT reason, count(*) AS rows FROM fact_rejects GROUP BY reason"

DIMENSION_CONFLICTS_SQL = INVENTORY_CTES + """
SELECT 'warehouse_province' AS kind, name AS member, variants FROM dim_warehouse WHERE variants > 1
UNION ALL
SELECT 'product_flag', name || ' / ' || category, variants FROM dim_product WHERE variants > 1"""

# -- measures, filters and joins over the fact -----------------------------------

MONTH_SQL = INVENTORY_CTES + "SELECT movement_id, CAST(date_trunc('month', moved_at) AS DATE) AS month FROM fact_movement"

TOTAL_COST_SQL = INVENTORY_CTES + "SELECT movement_id, total_cost FROM movements"

MONTHS_TO_EXPIRY_SQL = INVENTORY_CTES + """,
spans AS (
    SELECT movement_id, expires_at,
        least(expires_at, TIMESTAMP '2025-06-15 00:00:00') AS lo,
        greatest(expires_at, TIMESTAMP '2025-06-15 00:00:00') AS hi
    FROM fact_movement
)
SELECT movement_id,
    CAST(CASE WHEN expires_at IS NULL THEN NULL ELSE
        (CASE WHEN expires_at >= TIMESTAMP '2025-06-15 00:00:00' THEN 1 ELSE -1 END) *
        ((year(hi) * 12 + month(hi)) - (year(lo) * 12 + month(lo))
         - CASE WHEN day(hi) * 86400 + hour(hi) * 3600 + minute(hi) * 60 + second(hi)
                   < day(lo) * 86400 + hour(lo) * 3600 + minute(lo) * 60 + second(lo) THEN 1 ELSE 0 END)
    END AS INTEGER) AS months
FROM spans"""

NOT_NULL_EXPIRY_SQL = INVENTORY_CTES + "SELECT * FROM fact_movement WHERE expires_at IS NOT NULL"

DATE_RANGE_SQL = INVENTORY_CTES + """
SELECT * FROM fact_movement
WHERE moved_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'"""

EXPIRY_HORIZON_SQL = INVENTORY_CTES + """
SELECT f.* FROM fact_movement f JOIN dim_product p USING (product_id)
WHERE p.perishable AND f.expires_at <= TIMESTAMP '2025-09-13 00:00:00'"""

TRAILING_MONTH_SQL = INVENTORY_CTES + "SELECT * FROM fact_movement WHERE moved_at >= TIMESTAMP '2025-05-15 00:00:00'"

EXPIRY_ORDER_SQL = INVENTORY_CTES + """
SELECT movement_id, moved_at, expires_at FROM fact_movement WHERE expires_at < moved_at"""

KEY_LOOKUP_SQL = INVENTORY_CTES + """
SELECT p.source_file, p.line_no, w.warehouse_id, w.name AS warehouse_name
FROM staged p JOIN dim_warehouse w ON lower(strip_accents(p.wh)) = w.k AND p.wh <> ''"""

PARTIAL_KEY_SQL = INVENTORY_CTES + """
SELECT s.source_file, s.line_no, p.name AS product_name, p.category
FROM staged s JOIN dim_product p ON lower(strip_accents(s.prod)) = p.k AND s.prod <> ''"""

OPTIONAL_LOOKUP_SQL = INVENTORY_CTES + "SELECT movement_id, state FROM movements"

SNOWFLAKE_SQL = INVENTORY_CTES + "SELECT movement_id, warehouse, province, product, category FROM movements"

# -- reports --------------------------------------------------------------------

CATEGORY_TOTALS_SQL = INVENTORY_CTES + """
SELECT category, count(*) AS movements, CAST(sum(quantity) AS DECIMAL(22,2)) AS units,
       CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM movements GROUP BY category"""

SORTED_CATEGORY_TOTALS_SQL = CATEGORY_TOTALS_SQL + " ORDER BY total_cost DESC, category"

# The mean is computed from integer cents and rounded half away from zero to
# six places, so it does not pass through floating point.
EXPIRING_SQL = INVENTORY_CTES + """,
grouped AS (
    SELECT product, count(*) AS stock,
        CAST(sum(storage_cost * 100) AS HUGEINT) AS cents, count(storage_cost) AS n,
        min(expires_at) AS first_expiry
    FROM movements
    WHERE perishable AND expires_at <= TIMESTAMP '2025-09-13 00:00:00'
    GROUP BY product
)
SELECT product, stock,
    CASE WHEN n = 0 THEN NULL ELSE CAST(
        sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) / 1000000 END AS avg_cost,
    first_expiry
FROM grouped"""

EXPIRY_DETAIL_SQL = INVENTORY_CTES + """,
spans AS (
    SELECT *, least(expires_at, TIMESTAMP '2025-06-15 00:00:00') AS lo,
        greatest(expires_at, TIMESTAMP '2025-06-15 00:00:00') AS hi
    FROM movements WHERE expires_at IS NOT NULL
)
SELECT movement_id, product, quantity, storage_cost, total_cost,
    CAST((CASE WHEN expires_at >= TIMESTAMP '2025-06-15 00:00:00' THEN 1 ELSE -1 END) *
        ((year(hi) * 12 + month(hi)) - (year(lo) * 12 + month(lo))
         - CASE WHEN day(hi) * 86400 + hour(hi) * 3600 + minute(hi) * 60 + second(hi)
                   < day(lo) * 86400 + hour(lo) * 3600 + minute(lo) * 60 + second(lo) THEN 1 ELSE 0 END)
    AS INTEGER) AS months_left
FROM spans"""

LOAD_SUMMARY_SQL = INVENTORY_CTES + """
SELECT 'database created' AS status, (SELECT count(*) FROM fact_movement) AS movements,
       (SELECT count(*) FROM dim_product) AS products, (SELECT count(*) FROM dim_category) AS categories"""

WAREHOUSE_TOTALS_SQL = INVENTORY_CTES + """
SELECT warehouse, count(*) AS movements, count(quantity) AS with_quantity,
       CAST(sum(quantity) AS DECIMAL(22,2)) AS units, CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM movements GROUP BY warehouse"""

PRODUCT_COST_SQL = INVENTORY_CTES + """,
grouped AS (
    SELECT product, CAST(sum(storage_cost * 100) AS HUGEINT) AS cents, count(storage_cost) AS n,
        min(expires_at) AS first_expiry
    FROM movements GROUP BY product
)
SELECT product,
    CASE WHEN n = 0 THEN NULL ELSE CAST(
        sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) / 1000000 END AS avg_cost,
    first_expiry
FROM grouped"""

MONTH_TOTALS_SQL = INVENTORY_CTES + """
SELECT CAST(date_trunc('month', moved_at) AS DATE) AS month, count(*) AS movements,
       CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM movements GROUP BY 1"""

PROVINCE_CATEGORY_SQL = INVENTORY_CTES + """
SELECT province, category, count(*) AS movements, CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM movements
WHERE moved_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
GROUP BY province, category"""

STATE_TOTALS_SQL = INVENTORY_CTES + """
SELECT state, count(*) AS movements, CAST(sum(quantity) AS DECIMAL(22,2)) AS units,
       CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM movements GROUP BY state"""

CATEGORY_MONTH_SQL = INVENTORY_CTES + """
SELECT category, CAST(date_trunc('month', moved_at) AS DATE) AS month, count(*) AS movements,
       CAST(sum(quantity) AS DECIMAL(22,2)) AS units, CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost
FROM movements GROUP BY 1, 2"""

MISSING_FACT_SQL = INVENTORY_CTES + """
SELECT c.correction_id, c.movement_id FROM movement_corrections c
WHERE c.movement_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_movement f WHERE f.movement_id = c.movement_id)"""


def _domain_check(column: str, width: int) -> str:
    problem = f"CASE WHEN length({column}) > {width} THEN 'too_long'"
    if column in ("quantity", "storage_cost"):
        text = f"trim(replace({column}, ',', '.'), ' ')"
        value = f"TRY_CAST(regexp_replace({text}, '(\\.[0-9]{{3}})[0-9]+$', '\\1') AS DECIMAL(38,3))"
        problem += (
            f" WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?')"
            f" AND coalesce(abs(round({value}, 2)) >= 10000000000, true) THEN 'out_of_range'"
        )
    problem += " END"
    return (
        f"SELECT source_file, line_no, '{column}' AS column_name, {problem} AS problem "
        f"FROM movement_rows"
    )


# One branch per staged column, generated from the declared widths.
DOMAIN_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _domain_check(c, w) for c, w in MOVEMENT_WIDTHS.items()
) + ") WHERE problem IS NOT NULL"

# -- write jobs read back --------------------------------------------------------

FACT_LAYOUT_SQL = INVENTORY_CTES + """
SELECT *, CAST(date_trunc('month', moved_at) AS DATE) AS month FROM fact_movement"""

PURGE_COUNTS_SQL = INVENTORY_CTES + """
SELECT 'staging' AS table_name, 0 AS row_count
UNION ALL SELECT 'fact_movement', count(*) FROM fact_movement
UNION ALL SELECT 'dim_province', count(*) FROM dim_province
UNION ALL SELECT 'dim_warehouse', count(*) FROM dim_warehouse
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_state', count(*) FROM dim_state"""

GUARDED_INSERT_SQL = INVENTORY_CTES + """,
early AS (
    SELECT c.* FROM classified c JOIN movement_rows m USING (source_file, line_no)
    WHERE c.test_reason IS NULL AND m.received_at < TIMESTAMP '2025-01-01 00:00:00'
),
target AS (
    SELECT movement_id, moved_at, warehouse_id, product_id, state_id, quantity, storage_cost, expires_at
    FROM early QUALIFY ord = min(ord) OVER (PARTITION BY movement_id)
),
batch AS (SELECT * FROM fact_movement WHERE movement_id NOT IN (SELECT movement_id FROM target))
SELECT * FROM target
UNION ALL SELECT * FROM batch WHERE NOT EXISTS (SELECT 1 FROM batch WHERE expires_at < moved_at)"""

_MONTHLY = """
    SELECT CAST(date_trunc('month', moved_at) AS DATE) AS month, CAST(count(*) AS INTEGER) AS total_mov,
        CAST(sum(total_cost) AS DECIMAL(16,2)) AS total_cost
    FROM {source} GROUP BY 1"""

SUMMARY_REFRESH_SQL = INVENTORY_CTES + """,
fresh AS (""" + _MONTHLY.format(
    source="movements WHERE moved_at >= TIMESTAMP '2024-05-15 00:00:00'"
) + """)
SELECT month, total_mov, total_cost FROM stored_months
UNION ALL SELECT * FROM fresh WHERE month NOT IN (SELECT month FROM stored_months)"""

SUMMARY_RECOMPUTE_SQL = INVENTORY_CTES + """,
touched AS (
    SELECT DISTINCT CAST(date_trunc('month', moved_at) AS DATE) AS month FROM movements
    WHERE moved_at >= TIMESTAMP '2024-05-15 00:00:00'
),
whole AS (""" + _MONTHLY.format(
    source="movements WHERE CAST(date_trunc('month', moved_at) AS DATE) IN (SELECT month FROM touched)"
) + """)
SELECT month, total_mov, total_cost FROM stored_months WHERE month NOT IN (SELECT month FROM touched)
UNION ALL SELECT * FROM whole"""

# -- analyses and upkeep -----------------------------------------------------------

MOVEMENT_CUBE_SQL = INVENTORY_CTES + """
, monthly AS (SELECT *, CAST(date_trunc('month', moved_at) AS DATE) AS month FROM movements)
SELECT concat_ws(',', CASE WHEN grouping(province) = 0 THEN 'province' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
        CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
    province, category, state, month, count(*) AS movements, sum(quantity) AS units, sum(total_cost) AS total_cost
FROM monthly GROUP BY CUBE (province, category, state, month)"""

PRODUCT_CLASSES_SQL = INVENTORY_CTES + """
, costs AS (SELECT product, category, sum(total_cost) AS total_cost FROM movements GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER w AS cost_rank, sum(total_cost) OVER (w ROWS UNBOUNDED PRECEDING) AS running_cost,
        sum(total_cost) OVER () AS whole
    FROM costs WHERE total_cost > 0 WINDOW w AS (ORDER BY total_cost DESC, product, category)
)
SELECT product, category, total_cost, cost_rank, running_cost,
    CASE WHEN (running_cost - total_cost) * 100 < whole * 80 THEN 'A'
         WHEN (running_cost - total_cost) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
UNION ALL SELECT product, category, total_cost, NULL, NULL, 'C' FROM costs WHERE total_cost <= 0"""

IGNORED_RESENDS_SQL = INVENTORY_CTES + """
SELECT * FROM (
    SELECT d.source_file, d.line_no, d.movement_id, k.source_file AS kept_file, k.line_no AS kept_line, concat_ws(',',
        CASE WHEN d.moved_at IS DISTINCT FROM k.moved_at THEN 'moved_at' END,
        CASE WHEN d.warehouse_id IS DISTINCT FROM k.warehouse_id THEN 'warehouse' END,
        CASE WHEN d.product_id IS DISTINCT FROM k.product_id THEN 'product' END,
        CASE WHEN d.state_id IS DISTINCT FROM k.state_id THEN 'state' END,
        CASE WHEN d.quantity IS DISTINCT FROM k.quantity THEN 'quantity' END,
        CASE WHEN d.storage_cost IS DISTINCT FROM k.storage_cost THEN 'storage_cost' END,
        CASE WHEN d.expires_at IS DISTINCT FROM k.expires_at THEN 'expires_at' END) AS changed
    FROM classified d JOIN classified k USING (movement_id)
    WHERE d.reason = 'duplicate' AND k.reason IS NULL
) WHERE changed <> ''"""

SUMMARY_AUDIT_SQL = INVENTORY_CTES + """
, actual AS (
    SELECT CAST(date_trunc('month', moved_at) AS DATE) AS month, count(*) AS n, sum(total_cost) AS cost FROM movements GROUP BY 1
)
SELECT month, s.total_mov AS stored_mov, s.total_cost AS stored_cost, coalesce(a.n, 0) AS actual_mov, coalesce(a.cost, 0) AS actual_cost,
    CASE WHEN s.month IS NULL THEN 'missing' WHEN a.month IS NULL THEN 'no_facts'
         WHEN s.total_mov = a.n AND s.total_cost = a.cost THEN 'equal' ELSE 'differs' END AS status
FROM stored_months s FULL JOIN actual a USING (month)"""

REMAINING_MOVEMENTS_SQL = MOVEMENT_REPORT_SQL.replace(
    "FROM movement_rows m", "FROM movement_rows m WHERE received_at < '2024-03-01' OR received_at >= '2024-04-01'"
)

MERGED_MEMBERS_SQL = INVENTORY_CTES + """
, bare AS (
    SELECT 'p' AS dim, province_id AS id, name, '' AS parent, lower(strip_accents(trim(name, chr(9) || chr(10) || chr(13) || ' '))) AS t FROM dim_province
    UNION ALL SELECT 'c', category_id, name, '', lower(strip_accents(trim(name, chr(9) || chr(10) || chr(13) || ' '))) FROM dim_category
    UNION ALL SELECT 's', state_id, name, '', lower(strip_accents(trim(name, chr(9) || chr(10) || chr(13) || ' '))) FROM dim_state
),
kept AS (SELECT dim, id, name, first_value(name) OVER (PARTITION BY dim, t ORDER BY length(name), id) AS kept FROM bare),
wh AS (
    SELECT w.warehouse_id, p.kept AS province, first_value(w.name) OVER (
        PARTITION BY p.kept, lower(strip_accents(trim(w.name, chr(9) || chr(10) || chr(13) || ' '))) ORDER BY length(w.name), w.warehouse_id) AS warehouse
    FROM dim_warehouse w JOIN kept p ON p.dim = 'p' AND p.name = w.province
),
pr AS (
    SELECT d.product_id, c.kept AS category, d.perishable, first_value(d.name) OVER (
        PARTITION BY c.kept, d.perishable, lower(strip_accents(trim(d.name, chr(9) || chr(10) || chr(13) || ' '))) ORDER BY length(d.name), d.product_id) AS product
    FROM dim_product d JOIN kept c ON c.dim = 'c' AND c.name = d.category
)
SELECT f.movement_id, f.moved_at, wh.warehouse, wh.province, pr.product, pr.category, pr.perishable, s.kept AS state,
    f.quantity, f.storage_cost, f.expires_at
FROM fact_movement f JOIN wh USING (warehouse_id) JOIN pr USING (product_id) LEFT JOIN kept s ON s.dim = 's' AND s.id = f.state_id"""

EXACT_PRODUCT_SQL = INVENTORY_CTES + """
SELECT f.movement_id, f.moved_at, w.name AS warehouse, w.province, p.name AS product, p.category, p.perishable, s.name AS state,
    f.quantity, f.storage_cost, f.expires_at
FROM classified f
JOIN staged r USING (source_file, line_no)
JOIN dim_warehouse w USING (warehouse_id)
LEFT JOIN dim_product own ON own.k = lower(strip_accents(r.prod)) AND own.ck = lower(strip_accents(r.cat))
JOIN dim_product p ON p.product_id = coalesce(own.product_id, f.product_id)
LEFT JOIN dim_state s USING (state_id)
WHERE f.reason IS NULL"""

STOCK_SQL = INVENTORY_CTES + """
, moved AS (SELECT *, lower(strip_accents(state)) AS s FROM movements),
issued AS (
    SELECT warehouse, product, category, greatest(coalesce(sum(CASE WHEN s IN ('vendido', 'danado', 'vencido') THEN quantity
        WHEN s = 'recibido' AND quantity < 0 THEN -quantity END), 0), 0) AS n
    FROM moved GROUP BY ALL
),
lots AS (
    SELECT *, sum(quantity) OVER (PARTITION BY warehouse, product, category ORDER BY expires_at NULLS LAST, moved_at, movement_id
        ROWS UNBOUNDED PRECEDING) AS so_far
    FROM moved WHERE s = 'recibido' AND quantity > 0
)
SELECT movement_id, warehouse, product, category, expires_at, quantity AS received, least(quantity, so_far - n) AS units_left
FROM lots JOIN issued USING (warehouse, product, category) WHERE so_far > n"""

COMPLETENESS_SQL = INVENTORY_CTES + """
, facts AS (
    SELECT CAST(date_trunc('month', c.moved_at) AS DATE) AS month, s.received_at AS arrived,
        round(coalesce(c.quantity, 0) * coalesce(c.storage_cost, 0), 2) AS cost
    FROM classified c JOIN staged s USING (source_file, line_no) WHERE c.reason IS NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY arrived) AS n, count(*) OVER (PARTITION BY month) AS whole FROM facts)
SELECT month, count(*) AS movements, count(*) FILTER (arrived >= month + INTERVAL 1 MONTH) AS late_movements,
    coalesce(sum(cost) FILTER (arrived >= month + INTERVAL 1 MONTH), 0) AS late_cost,
    min(arrived) FILTER (n * 100 >= whole * 99) AS settled_at, max(arrived) AS complete_at
FROM ranked GROUP BY month"""

RESENT_FILES_SQL = """
WITH files AS (
    SELECT source_file, count(*) AS file_rows, row_number() OVER (ORDER BY min(received_at), source_file) AS f FROM movement_rows GROUP BY 1
),
held AS (SELECT f, source_file, file_rows, struct_pack(""" + ", ".join(f"{c} := {c}" for c in MOVEMENT_WIDTHS) + """) AS r FROM movement_rows JOIN files USING (source_file)),
first AS (SELECT r, min(f) AS f FROM held GROUP BY r)
SELECT h.source_file, a.source_file AS first_file, count(*) AS repeated_rows, h.file_rows
FROM held h JOIN first ON first.r IS NOT DISTINCT FROM h.r JOIN files a ON a.f = first.f
WHERE first.f < h.f GROUP BY ALL"""

PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS nulls, count(*) FILTER (trim({c}, ' ') = '') AS blanks,
    coalesce(max(length({c})), 0) AS longest, count(DISTINCT {c}) FILTER (trim({c}, ' ') <> '') AS spellings,
    count(DISTINCT lower(strip_accents(trim({c}, ' ')))) FILTER (trim({c}, ' ') <> '') AS members,
    (SELECT {c} FROM {table} WHERE trim({c}, ' ') <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_common,
    coalesce((SELECT count(*) FROM {table} WHERE trim({c}, ' ') <> '' GROUP BY {c} ORDER BY 1 DESC LIMIT 1), 0) AS most_common_rows
FROM {table}"""
    for table, columns in (("movement_rows", MOVEMENT_WIDTHS), ("geo_rows", GEOGRAPHY_WIDTHS))
    for c in columns
)

PUBLISHED_MOVEMENTS_SQL = MOVEMENT_REPORT_SQL.replace("FROM movement_rows m", "FROM movement_rows m WHERE received_at < '2025-07-01'")

CHANGES_SQL = f"""
SELECT movement_id, CASE WHEN o.movement_id IS NULL THEN 'insert' WHEN n.movement_id IS NULL THEN 'delete' ELSE 'update' END AS change,
    n.moved_at, n.warehouse, n.province, n.product, n.category, n.perishable, n.state, n.quantity, n.storage_cost, n.expires_at
FROM ({PUBLISHED_MOVEMENTS_SQL}) o FULL JOIN ({REMAINING_MOVEMENTS_SQL}) n USING (movement_id)
WHERE o IS DISTINCT FROM n"""
