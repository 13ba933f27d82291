"""DuckDB statements of the keyed merges."""

from emberline.operators.gridding_sql import CURRENT_FIRES_SQL
from emberline.operators.merge import READING_COLUMNS

# Each fire's preferred report and its report count.
UPSERT_CURRENT_FIRES_SQL = CURRENT_FIRES_SQL

_REST = [c for c in READING_COLUMNS if c not in ("obs_time", "received_at", "source_file", "native_id")]
_KEY = "upper(regexp_replace(network_name, '^\\s+|\\s+$', '', 'g')), " \
       "upper(regexp_replace(native_id, '^\\s+|\\s+$', '', 'g')), obs_time"
_COLS = ", ".join("upper(regexp_replace(native_id, '^\\s+|\\s+$', '', 'g')) AS native_id" if c == "native_id"
                  else c for c in READING_COLUMNS)

# Each station's newest arrival per observation time and its version count.
UPSERT_READINGS_LATEST_SQL = f"""
SELECT {_COLS}, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, source_file ASC NULLS FIRST,
           {", ".join(f"{c} ASC NULLS LAST" for c in _REST)}, native_id ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY {_KEY}) AS n_versions
  FROM station_readings)
WHERE rn = 1
"""
