"""Plain SQL statements of the geography results (DuckDB dialect), for
cross-checking the DataFrame jobs. Codes compare as ``lower(rtrim(code))``."""

GEO_CTES = """
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY source_file, line_no) AS ord FROM geo_rows
),
departments AS (
    SELECT lower(rtrim(department_id, ' ')) AS k, arg_min(department_id, ord) AS department_id,
        arg_min(department_name, ord) AS name
    FROM ordered WHERE department_id IS NOT NULL GROUP BY 1
),
municipalities AS (
    SELECT municipality_id, department_id, municipality_name AS name, kind, longitude, latitude FROM geo_rows
)
"""

DEPARTMENTS_SQL = GEO_CTES + "SELECT department_id, name FROM departments"

MUNICIPALITIES_SQL = GEO_CTES + "SELECT * FROM municipalities"

TABLE_COUNTS_SQL = GEO_CTES + """
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'municipalities', count(*) FROM municipalities"""

PREVIEW_SQL = GEO_CTES + "SELECT * FROM municipalities ORDER BY municipality_id LIMIT 10"

RENAMED_SQL = """
SELECT municipality_id AS code, municipality_name AS name, department_id AS department, 'geo' AS source
FROM geo_rows"""

NULL_REQUIRED_SQL = """
SELECT source_file, line_no, 'department_id' AS column_name FROM geo_rows WHERE department_id IS NULL
UNION ALL SELECT source_file, line_no, 'department_name' FROM geo_rows WHERE department_name IS NULL
UNION ALL SELECT source_file, line_no, 'municipality_id' FROM geo_rows WHERE municipality_id IS NULL
UNION ALL SELECT source_file, line_no, 'municipality_name' FROM geo_rows WHERE municipality_name IS NULL"""

NAME_VARIANTS_SQL = GEO_CTES + """
SELECT d.department_id, v.names, d.name AS kept
FROM (SELECT lower(rtrim(department_id, ' ')) AS k, count(DISTINCT department_name) AS names
      FROM geo_rows WHERE department_id IS NOT NULL GROUP BY 1) v
JOIN departments d USING (k) WHERE v.names >= 2"""

MUNICIPALITY_COUNTS_SQL = GEO_CTES + """
SELECT d.department_id, d.name, count(g.line_no) AS municipalities
FROM departments d LEFT JOIN geo_rows g ON lower(rtrim(g.department_id, ' ')) = d.k
GROUP BY d.department_id, d.name"""

APPEND_SQL = GEO_CTES + """,
target AS (
    SELECT municipality_id, department_id, municipality_name AS name, kind, longitude, latitude
    FROM geo_rows WHERE line_no < 1000
),
batch AS (
    SELECT municipality_id, department_id, municipality_name AS name, kind, longitude, latitude
    FROM geo_rows WHERE line_no >= 1000
),
refused AS (
    SELECT EXISTS (SELECT 1 FROM batch WHERE municipality_id IS NULL OR department_id IS NULL OR name IS NULL)
        OR EXISTS (SELECT 1 FROM (SELECT municipality_id FROM target UNION ALL SELECT municipality_id FROM batch)
                   GROUP BY lower(rtrim(municipality_id, ' ')) HAVING count(*) > 1)
        OR EXISTS (SELECT 1 FROM batch b WHERE b.department_id IS NOT NULL AND NOT EXISTS
                   (SELECT 1 FROM departments d WHERE d.k = lower(rtrim(b.department_id, ' ')))) AS no
)
SELECT * FROM target
UNION ALL SELECT * FROM batch WHERE NOT (SELECT no FROM refused)"""
