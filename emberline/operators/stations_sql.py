"""DuckDB statement of the feed audit, used to test the Spark job."""


def _keyed(table: str) -> str:
    def trimmed(column: str) -> str:
        return rf"upper(regexp_replace({column}, '^\s+|\s+$', '', 'g')) AS {column}"

    return f"(SELECT * REPLACE ({trimmed('network_name')}, {trimmed('native_id')}) FROM {table})"


_CELL = "round_even(CAST({t}.longitude AS DOUBLE) * 10, 0) = round_even(CAST({u}.longitude AS DOUBLE) * 10, 0) " \
        "AND round_even(CAST({t}.latitude AS DOUBLE) * 10, 0) = round_even(CAST({u}.latitude AS DOUBLE) * 10, 0)"

AUDIT_STATION_FEED_SQL = f"""
WITH s AS {_keyed("stations")}, r AS {_keyed("station_readings")},
reg AS (SELECT network_name, native_id, count(*) AS registry_rows FROM s GROUP BY ALL),
rows AS (
  SELECT r.*, CAST(obs_time AS DATE) AS day,
    NOT EXISTS (SELECT 1 FROM s WHERE s.network_name = r.network_name AND s.native_id = r.native_id
                AND CAST(r.obs_time AS DATE) BETWEEN s.active_from AND coalesce(s.active_to, DATE '9999-01-01')) AS outside,
    r.longitude IS NOT NULL AND r.latitude IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM s WHERE s.network_name = r.network_name AND s.native_id = r.native_id
      AND {_CELL.format(t="s", u="r")}) AS moved
  FROM r),
gaps AS (SELECT network_name, native_id, max(gap) AS longest FROM (
  SELECT network_name, native_id, day - lag(day) OVER (PARTITION BY network_name, native_id ORDER BY day) AS gap
  FROM (SELECT DISTINCT network_name, native_id, day FROM rows)) GROUP BY ALL),
fed AS (
  SELECT network_name, native_id, count(*) AS n_rows, count(DISTINCT obs_time) AS n_observations,
         count(DISTINCT day) AS days_reported, min(obs_time) AS first_obs, max(obs_time) AS last_obs,
         count(*) FILTER (WHERE received_at > obs_time + INTERVAL 24 HOURS) AS late_rows,
         count(*) FILTER (WHERE outside) AS outside_service, count(*) FILTER (WHERE moved) AS moved_rows
  FROM rows GROUP BY ALL)
SELECT network_name, native_id, coalesce(registry_rows, 0) AS registry_rows, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_observations, 0) AS n_observations, coalesce(days_reported, 0) AS days_reported, first_obs, last_obs,
       CAST(longest AS INTEGER) AS longest_gap_days, coalesce(late_rows, 0) AS late_rows,
       CASE WHEN registry_rows IS NOT NULL THEN coalesce(outside_service, 0) END AS outside_service,
       CASE WHEN registry_rows IS NOT NULL THEN coalesce(moved_rows, 0) END AS moved_rows
FROM reg FULL JOIN fed USING (network_name, native_id) LEFT JOIN gaps USING (network_name, native_id)
"""
