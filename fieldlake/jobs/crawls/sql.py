"""DuckDB reference SQL for independently cross-checking the crawl audits."""

from fieldlake.sources.sql import PAGE_RECORDS_SQL

_FLAGGED_PAGES_SQL = """
SELECT *, page_id = max(page_id) FILTER (http_status = 200 AND json_valid(body))
                    OVER (PARTITION BY endpoint, tenant, segment, url) AS counted
FROM api_pages
"""

CRAWL_COMPLETENESS_SQL = f"""
SELECT endpoint, tenant, segment, count(*) AS requests, count(*) FILTER (counted) AS pages,
    count(DISTINCT url) - pages AS failed_urls,
    coalesce(sum(if(counted, json_array_length(body, list_path), 0)), 0)::BIGINT AS records,
    max(if(counted, (body->>total_path)::BIGINT, NULL)) AS declared_total,
    coalesce(failed_urls = 0 AND records = declared_total, false) AS complete
FROM ({_FLAGGED_PAGES_SQL})
JOIN (VALUES ('packages', '$.result.results', '$.result.count'),
             ('analytics', '$.results', '$.meta.total_rows'),
             ('assets', '$.data', '$._page.total')) paths(endpoint, list_path, total_path)
    USING (endpoint)
GROUP BY endpoint, tenant, segment
"""

LINK_CHAINS_SQL = f"""
WITH RECURSIVE linked AS (
    SELECT *, dense_rank() OVER (ORDER BY endpoint, tenant, segment) AS crawl
    FROM ({_FLAGGED_PAGES_SQL})
    WHERE endpoint IN ('publications', 'persons', 'projects', 'categories', 'funding_sources')
), good AS (
    SELECT crawl, url, page_id, page_offset, coalesce(json_array_length(body, 'hits'), 0) AS hits,
        nullif(body->>if(endpoint = 'publications', 'nextSearchAfterResults', 'nextResults'), '')
            AS link
    FROM linked WHERE counted
), walk AS (
    SELECT crawl, [url] AS passed, hits::BIGINT AS hits, link FROM good
    WHERE page_id IN (SELECT min(page_id) FROM good WHERE page_offset = 0 GROUP BY crawl)
    UNION ALL
    SELECT walk.crawl, list_append(passed, url), walk.hits + good.hits::BIGINT, good.link
    FROM walk JOIN good ON good.crawl = walk.crawl AND good.url = walk.link
    WHERE NOT list_contains(passed, url)
), ends AS (
    SELECT * FROM walk QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY crawl)
)
SELECT endpoint, tenant, segment,
    CASE WHEN passed IS NULL THEN 'no_start' WHEN link IS NULL THEN 'complete'
         WHEN list_contains(passed, link) THEN 'loop' ELSE 'broken' END AS outcome,
    coalesce(len(passed), 0) AS pages_reached, coalesce(hits, 0) AS hits_reached,
    good_pages - pages_reached AS pages_unreached
FROM (
    SELECT crawl, endpoint, tenant, segment, count(*) FILTER (counted) AS good_pages
    FROM linked GROUP BY ALL
) LEFT JOIN ends USING (crawl)
"""

UNANSWERED_REQUESTS_SQL = """
SELECT endpoint, tenant, segment, url, count(*) AS tries,
       arg_max(http_status, page_id) AS last_status, max(fetched_at) AS last_tried_at,
       if(last_status = 200, 'unreadable', 'failed') AS problem,
       CASE WHEN last_status // 100 = 4 AND last_status NOT IN (408, 429) THEN 'skip'
            WHEN tries >= 5 THEN 'give_up' ELSE 'retry' END AS action
FROM api_pages
GROUP BY endpoint, tenant, segment, url
HAVING count(*) FILTER (http_status = 200 AND json_valid(body)) = 0
"""

_YEAR_PAGES_FILTER = """endpoint = 'publications'
    AND segment IN (SELECT range::VARCHAR FROM range(1979, 2026))"""

YEAR_SLICES_SQL = f"""
WITH asked AS (SELECT tenant, try_cast(segment AS INT) AS year FROM api_pages WHERE {_YEAR_PAGES_FILTER}),
landed AS (
    SELECT tenant, year, count(*) OVER (PARTITION BY tenant, id) AS years
    FROM (
        SELECT DISTINCT tenant, try_cast(segment AS INT) AS year, record ->> 'id' AS id
        FROM ({PAGE_RECORDS_SQL.format(path="$.hits", condition=_YEAR_PAGES_FILTER)})
    )
    WHERE id IS NOT NULL
),
slices AS (
    SELECT tenant, unnest(range(1979, 2026))::INT AS year FROM (SELECT DISTINCT tenant FROM asked)
)
SELECT tenant, year,
       (SELECT count(*) FROM asked a WHERE (a.tenant, a.year) = (s.tenant, s.year)) AS requests,
       (SELECT count(*) FROM landed l WHERE (l.tenant, l.year) = (s.tenant, s.year)) AS records,
       (SELECT count(*) FROM landed l WHERE (l.tenant, l.year) = (s.tenant, s.year) AND years > 1)
           AS shared_records
FROM slices s
"""
