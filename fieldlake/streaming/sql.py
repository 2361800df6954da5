"""DuckDB reference SQL for independently validating the streaming queries' final tables."""

from fieldlake.jobs.stations.sql import (
    DETECTIONS_SQL,
    MERGED_VOLTAGES_SQL,
    TIMED_DELIVERIES_SQL,
)

UPSERTED_VOLTAGES_SQL = f"""
SELECT reader__site__slug, read_at, arrival_id, fetched_at, voltage
FROM ({MERGED_VOLTAGES_SQL})
JOIN (SELECT DISTINCT arrival_id, fetched_at FROM station_readings) USING (arrival_id)
"""

# Assumes micro-batches arrive in delivery order; otherwise the stream keeps the earliest batch's row.
FIRST_WATER_READINGS_SQL = """
SELECT site_code, read_at, arrival_id, water_temp, water_level
FROM station_readings WHERE feed = 'environment_data' AND read_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_code, read_at ORDER BY fetched_at, arrival_id) = 1
"""

ARCHIVED_FOLDERS_SQL = f"""
SELECT feed, location, year, month, day, count(*) AS records,
    count(DISTINCT arrival_id) AS arrivals, count(DISTINCT fetched_at) AS runs
FROM ({TIMED_DELIVERIES_SQL}) GROUP BY ALL
"""

HOURLY_DETECTIONS_SQL = f"""
SELECT site_code, to_timestamp(floor(epoch(detected_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (tag_decimal <> '992.000000659918') AS fish_detections,
    count(*) FILTER (tag_decimal = '992.000000659918') AS test_detections
FROM ({DETECTIONS_SQL}) GROUP BY ALL
"""

TAG_SIGHTINGS_SQL = f"""
SELECT tag_decimal, min(detected_at) AS first_seen,
    first(site_code ORDER BY detected_at, site_code) AS first_site, max(detected_at) AS last_seen,
    last(site_code ORDER BY detected_at, site_code) AS last_site,
    count(DISTINCT site_code)::INT AS sites
FROM ({DETECTIONS_SQL}) GROUP BY ALL
"""
