"""DuckDB SQL that extracts records from the latest valid page per URL, for cross-checking jobs."""

PAGE_RECORDS_SQL = """
SELECT * EXCLUDE (listed), unnest(listed) AS record, generate_subscripts(listed, 1) - 1 AS position
FROM (
    SELECT endpoint, tenant, segment, page_id, json_extract(body, '{path}[*]') AS listed
    FROM api_pages
    WHERE {condition} AND http_status = 200 AND json_valid(body)
    QUALIFY page_id = max(page_id) OVER (PARTITION BY url)
)
"""
