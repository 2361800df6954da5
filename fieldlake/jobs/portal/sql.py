"""DuckDB reference queries used to independently cross-check the portal results."""

from fieldlake.sources.sql import PAGE_RECORDS_SQL

_PACKAGES = rf"""
SELECT * FROM (
    SELECT *, record->>'id' AS id
    FROM ({PAGE_RECORDS_SQL.format(path="$.result.results", condition="endpoint = 'packages'")})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, position DESC) = 1
)
WHERE id IS NOT NULL AND list_bool_and([
    coalesce(day, '') = ''
    OR regexp_full_match(day, '\d\d\d\d-\d\d?-\d\d?') AND try_cast(day AS DATE) IS NOT NULL
    FOR day IN [record->>'embargo', record->>'temporal_start', record->>'temporal_end']
])
"""
_COMMA_LIST = r"""
    coalesce([regexp_replace(item, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
              FOR item IN string_split(nullif(record->>'{0}', ''), ',')], []) AS {0}"""

PACKAGES_SQL = f"""
SELECT id, record->>'name' AS name, record->>'title' AS title,
    {_COMMA_LIST.format("associated_parties")}, {_COMMA_LIST.format("datasets")},
    {_COMMA_LIST.format("funding")}, {_COMMA_LIST.format("location")},
    {_COMMA_LIST.format("persons")}, {_COMMA_LIST.format("protocol")},
    {_COMMA_LIST.format("scientific_name")},
    try_cast(record->>'embargo' AS DATE) AS embargo,
    try_cast(record->>'temporal_start' AS DATE) AS temporal_start,
    try_cast(record->>'temporal_end' AS DATE) AS temporal_end,
    record->>'$.organization.name' AS organization_name,
    record->>'$.organization.title' AS organization_title,
    [e->>'value' FOR e IN json_extract(record, '$.extras[*]') IF (e->>'key') = 'base_name'][-1]
        AS extras_base_name,
    [tag->>'name' FOR tag IN json_extract(record, '$.tags[*]')] AS tags,
    '[' || array_to_string(
        [r FOR r IN json_extract_string(record, '$.resources[*].id') IF r <> ''], ', '
    ) || ']' AS resources_ids,
    concat(tenant, '/dataset/', record->>'name') AS url
FROM ({_PACKAGES})
"""

_FIELD_WITH_FALLBACK = """
    CASE WHEN coalesce((resource->'{0}')::VARCHAR, 'null') IN ('null', '""', '0', '0.0')
              AND (resource->>'{1}') <> 'None'
         THEN resource->>'{1}' ELSE resource->>'{0}' END AS {0}"""

PACKAGE_RESOURCES_SQL = f"""
SELECT package_id, position::INT AS position, package_name,
    resource->>'id' AS id, resource->>'name' AS name,
    {_FIELD_WITH_FALLBACK.format("size", "Size")}, {_FIELD_WITH_FALLBACK.format("created", "Created")},
    {_FIELD_WITH_FALLBACK.format("mimetype", "Media type")}
FROM (
    SELECT id AS package_id, record->>'name' AS package_name,
        unnest(json_extract(record, '$.resources[*]')) AS resource,
        generate_subscripts(json_extract(record, '$.resources[*]'), 1) - 1 AS position
    FROM ({_PACKAGES})
)
"""

ANALYTICS_METRICS_SQL = f"""
SELECT tenant, dimension, record->>'$.dimensions[0]' AS value,
    (record->>'$.metrics[0]')::BIGINT AS visitors,
    (record->>'$.metrics[1]')::BIGINT AS visits,
    (record->>'$.metrics[2]')::BIGINT AS pageviews,
    (record->>'$.metrics[3]')::DOUBLE AS bounce_rate,
    (record->>'$.metrics[4]')::DOUBLE AS visit_duration
FROM ({PAGE_RECORDS_SQL.format(path="$.results", condition="endpoint = 'analytics'")})
JOIN (VALUES ('time:day', 'date'), ('event:page', 'page'), ('visit:source', 'source'),
             ('visit:country_name', 'country'), ('visit:device', 'device'),
             ('visit:browser', 'browser'), ('visit:os', 'os')) names(segment, dimension)
    USING (segment)
WHERE json_array_length(record, '$.dimensions') = 1 AND json_array_length(record, '$.metrics') = 5
QUALIFY row_number() OVER (
    PARTITION BY tenant, dimension, value ORDER BY page_id DESC, position DESC
) = 1
"""

_VISITS = """
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
), hits AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM paused
), visits AS (
    SELECT user_id, visit, min(ts) AS started, count(*) AS hits,
        count(*) FILTER (event_type = 'view') AS visit_views,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
    FROM hits GROUP BY ALL
)
"""
_METRICS = """
    count(DISTINCT user_id) AS visitors, count(*) AS visits, sum({0})::BIGINT AS pageviews,
    100 * avg((hits = 1)::INT) AS bounce_rate, avg(seconds) AS visit_duration"""

DAILY_TRAFFIC_SQL = f"""{_VISITS}
SELECT started::DATE AS day, {_METRICS.format("visit_views")} FROM visits GROUP BY 1
"""

TRAFFIC_BREAKDOWN_SQL = f"""{_VISITS}, labelled AS (
    SELECT user_id, visit, event_type,
        unnest(['event_type', 'page', 'hour']) AS dimension,
        unnest([event_type, try(props->>'k'), strftime(ts, '%H')]) AS label
    FROM hits
)
SELECT dimension, value, {_METRICS.format("value_views")}
FROM (
    SELECT dimension, coalesce(label, '(none)') AS value, user_id, visit,
        count(*) FILTER (event_type = 'view') AS value_views
    FROM labelled GROUP BY ALL
) JOIN visits USING (user_id, visit)
GROUP BY 1, 2
"""
