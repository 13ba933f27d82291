"""DuckDB statements of the export-line reports."""

from emberline.operators.exports import SENSOR_FAMILIES

# Data rows per export file (non-empty lines after the header) and in total.
SOURCE_ROW_COUNTS_SQL = """
WITH l AS (SELECT file_name, CASE WHEN line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' THEN 1 ELSE 0 END AS d
           FROM weather_csv_lines)
SELECT file_name, CAST(sum(d) AS BIGINT) AS data_rows FROM l GROUP BY file_name
UNION ALL SELECT NULL, CAST(sum(d) AS BIGINT) FROM l
"""

_MATCH = " UNION ALL ".join(
    f"SELECT measure, '{fam}' AS family FROM names WHERE "
    + " OR ".join(f"contains(upper(measure), '{frag}')" for frag in frags)
    for fam, frags in SENSOR_FAMILIES.items())

# Measure header names matched to sensor families by name fragment.
COLUMN_FAMILIES_SQL = f"""
WITH h AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM weather_csv_lines WHERE line_no = 1),
names AS (SELECT DISTINCT unnest(f[7:]) AS measure FROM h),
m AS ({_MATCH})
SELECT measure, family FROM m
UNION ALL SELECT measure, NULL FROM names WHERE measure NOT IN (SELECT measure FROM m)
"""

# Distinct raw humidity texts, parsed value and frequency.
COERCE_NUMERIC_SQL = r"""
SELECT rel_hum,
  CASE WHEN regexp_matches(regexp_replace(rel_hum, '^\s+|\s+$', '', 'g'),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(regexp_replace(rel_hum, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
  count(*) AS n_rows
FROM station_readings WHERE rel_hum IS NOT NULL GROUP BY rel_hum
"""
