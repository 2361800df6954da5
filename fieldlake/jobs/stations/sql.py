"""DuckDB reference SQL for independently cross-checking the station queries."""

_TAGS = r"""
SELECT DISTINCT arrival_id, site_code, reader.site.slug AS reader__site__slug, antenna, tag,
    CASE WHEN regexp_full_match(tag, '(?i)[0-9a-f]{{1,15}}\.[0-9a-f]{{1,15}}') THEN printf(
        '%d.%012d',
        ('0x' || split_part(tag, '.', 1))::BIGINT, ('0x' || split_part(tag, '.', 2))::BIGINT
    ) END AS tag_decimal,
    detected_at
FROM {source} WHERE feed = 'tags'
"""
_VOLTAGES = """
SELECT reader.site.slug AS reader__site__slug, read_at, arrival_id, site_code,
    reader.serial AS reader__serial, voltage
FROM {source}
WHERE feed = 'readers_voltage' AND reader__site__slug IS NOT NULL AND read_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reader__site__slug, read_at ORDER BY fetched_at DESC, arrival_id DESC
) = 1
"""
_WATER_READINGS = """
SELECT site_code, read_at, arrival_id, fetched_at, water_temp, water_level
FROM (
    SELECT *, max(read_at) OVER (
        ORDER BY fetched_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS passed
    FROM {source} WHERE feed = 'environment_data' AND read_at IS NOT NULL
)
WHERE passed IS NULL OR read_at >= passed
QUALIFY row_number() OVER (PARTITION BY site_code, read_at ORDER BY fetched_at, arrival_id) = 1
"""

TAG_DELIVERIES_SQL = _TAGS.format(source="station_readings")
MERGED_VOLTAGES_SQL = _VOLTAGES.format(source="station_readings")
CURSOR_READINGS_SQL = _WATER_READINGS.format(source="station_readings")

TIMED_DELIVERIES_SQL = """
SELECT *, if(feed = 'tags', detected_at, read_at) AS time, site_code AS location,
    year(timezone('UTC', time))::INT AS year, month(timezone('UTC', time))::INT AS month,
    day(timezone('UTC', time))::INT AS day
FROM station_readings WHERE time IS NOT NULL
"""

BACKFILL_REPORT_SQL = f"""
WITH selected AS (
    SELECT DISTINCT * FROM ({TIMED_DELIVERIES_SQL})
    WHERE site_code <> 'S16' AND time >= '2025-05-20 00:00:00Z' AND time < '2025-06-12 00:00:00Z'
), kept AS (
    SELECT arrival_id FROM ({_TAGS.format(source="selected")})
    UNION ALL SELECT arrival_id FROM ({_VOLTAGES.format(source="selected")})
    UNION ALL SELECT arrival_id FROM ({_WATER_READINGS.format(source="selected")})
)
SELECT feed, site_code, count(*) AS received, count(*) FILTER (is_kept) AS stored,
    min(time) FILTER (is_kept) AS first_time, max(time) FILTER (is_kept) AS last_time
FROM (SELECT *, arrival_id IN (FROM kept) AS is_kept FROM selected)
GROUP BY ALL
"""

EXPORTED_PARTITIONS_SQL = f"""
SELECT feed, location, year, month, day, count(*) AS records, min(time) AS first_time,
    max(time) AS last_time, max(arrival_id) AS last_arrival_id
FROM (
    SELECT * FROM ({TIMED_DELIVERIES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY feed, site_code, time, tag ORDER BY fetched_at DESC, arrival_id DESC
    ) = 1
)
GROUP BY ALL
"""

DETECTIONS_SQL = f"""
SELECT DISTINCT tag_decimal, site_code, detected_at FROM ({TAG_DELIVERIES_SQL})
WHERE tag_decimal IS NOT NULL AND detected_at IS NOT NULL
"""
_DETECTION_TRANSITIONS = f"""
SELECT *, lag(site_code) OVER timeline AS from_site,
    (epoch_us(detected_at) - epoch_us(lag(detected_at) OVER timeline)) / 1e6 AS seconds
FROM ({DETECTIONS_SQL})
WINDOW timeline AS (PARTITION BY tag_decimal ORDER BY detected_at, site_code)
"""

TAG_VISITS_SQL = f"""
SELECT tag_decimal, visit_no, site_code, min(detected_at) AS arrived_at,
    max(detected_at) AS left_at, count(*) AS detections
FROM (
    SELECT *, count(*) FILTER (from_site IS DISTINCT FROM site_code OR seconds > 1800)
              OVER (PARTITION BY tag_decimal ORDER BY detected_at, site_code) AS visit_no
    FROM ({_DETECTION_TRANSITIONS})
)
GROUP BY ALL
"""

FISH_MOVEMENTS_SQL = f"""
SELECT from_site, site_code AS to_site, count(*) AS moves, count(DISTINCT tag_decimal) AS fish,
    min(seconds) AS min_seconds, median(seconds) AS median_seconds
FROM ({_DETECTION_TRANSITIONS}) WHERE from_site <> site_code AND tag_decimal <> '992.000000659918'
GROUP BY ALL
"""

DETECTIONS_WITH_WATER_SQL = f"""
SELECT tag_decimal, site_code, detected_at, if(fresh, read_at, NULL) AS read_at,
    if(fresh, water_temp, NULL) AS water_temp, if(fresh, water_level, NULL) AS water_level
FROM (
    SELECT seen.*, read_at, water_temp, water_level,
        epoch_us(seen.detected_at) - epoch_us(read_at) <= 6 * 3600e6 AS fresh
    FROM ({DETECTIONS_SQL}) seen ASOF LEFT JOIN (
        SELECT * FROM station_readings WHERE feed = 'environment_data' AND read_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site_code, read_at ORDER BY arrival_id) = 1
    ) water ON seen.site_code = water.site_code AND seen.detected_at >= read_at
)
"""

READER_OUTAGES_SQL = f"""
SELECT reader__site__slug, lag(read_at) OVER timeline AS silent_from, read_at AS silent_until,
    (epoch_us(read_at) - epoch_us(silent_from)) / 3600e6 AS hours,
    lag(voltage) OVER timeline AS voltage_before, voltage AS voltage_after
FROM ({MERGED_VOLTAGES_SQL}) WHERE read_at >= '2001-01-01 00:00:00Z'
WINDOW timeline AS (PARTITION BY reader__site__slug ORDER BY read_at)
QUALIFY hours > 6
"""

SITE_OUTCOMES_SQL = """
SELECT site_code, day, count(listed) AS loaded,
    count(*) FILTER (listed IS NULL AND last_status = 403) AS forbidden,
    count(*) FILTER (listed IS NULL AND last_status <> 403) AS failed,
    coalesce(sum(listed), 0)::BIGINT AS records
FROM (
    SELECT tenant AS site_code, segment AS day, arg_max(http_status, page_id) AS last_status,
        json_array_length(
            arg_max(body, page_id) FILTER (http_status = 200 AND try(json_type(body)) = 'ARRAY')
        ) AS listed
    FROM api_pages WHERE endpoint = 'station_tags' GROUP BY tenant, segment, url
)
GROUP BY ALL
"""

# Exact results used to validate the two approximate queries.
EXACT_FISH_COUNTS_SQL = f"""
SELECT site_code, detected_at::DATE AS day, count(DISTINCT tag_decimal) AS fish
FROM ({DETECTIONS_SQL}) GROUP BY ROLLUP (site_code, day)
"""

SORTED_SENSOR_VALUES_SQL = """
SELECT site_code, measure, list(value ORDER BY value) AS sorted
FROM (UNPIVOT (SELECT DISTINCT * FROM station_readings)
      ON voltage, water_temp, water_level INTO NAME measure VALUE value)
WHERE NOT isnan(value) GROUP BY ALL
"""
