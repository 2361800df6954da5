"""DuckDB SQL equivalents of the staff jobs, used as an independent cross-check."""

from fieldlake.sources.sql import PAGE_RECORDS_SQL

PORTRAIT_ACTIONS_SQL = f"""
WITH staff AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY name) AS bears_name
    FROM (
        SELECT employee_id, row_no, firstname || ' ' || lastname AS name,
            'portraits/' || employee_id || '.jpg' AS target_path
        FROM employees QUALIFY row_no = max(row_no) OVER (PARTITION BY employee_id)
    )
), photos AS (
    SELECT record->>'id' AS asset_id, record->>'headline' AS headline,
        try_cast(record->>'dateArchived' AS TIMESTAMPTZ) AS archived_at
    FROM ({PAGE_RECORDS_SQL.format(path="$.data", condition="endpoint = 'assets'")})
    WHERE asset_id IS NOT NULL AND archived_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY headline ORDER BY record->>'dateArchived' DESC, page_id, position
    ) = 1
)
SELECT employee_id, name, asset_id, target_path,
    CASE WHEN asset_id IS NULL THEN 'no_portrait'
         WHEN archived_at <= copied.modified_at THEN 'up_to_date'
         WHEN original.content IS NULL THEN 'download_failed'
         WHEN copied.path IS NOT NULL THEN 'replace' ELSE 'create' END AS action
FROM staff
LEFT JOIN photos ON if(bears_name, name, NULL) = headline
LEFT JOIN stored_files copied ON copied.path = target_path
LEFT JOIN stored_files original ON original.path = 'media/' || asset_id || '.jpg'
"""

WITHOUT_PORTRAIT_SQL = f"""
SELECT employee_id, name FROM ({PORTRAIT_ACTIONS_SQL}) WHERE action = 'no_portrait'
ORDER BY employee_id
"""

BUDGET_OVERVIEW_SQL = f"""
WITH exported AS (
    SELECT *, record->>'projectId' AS project_id, record->>'employeeId' AS employee_id,
        record->>'unitId' AS unit_id, record->>'$.leader.employeeId' AS leader_id,
        if(endpoint = 'erp_budget', record->'amount', record->'hours') AS sent,
        if(json_type(sent) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), sent::DOUBLE, NULL) AS number
    FROM ({PAGE_RECORDS_SQL.format(path="$", condition="endpoint LIKE 'erp%'")})
), current AS (
    FROM exported
    QUALIFY 1 = row_number() OVER (
        PARTITION BY endpoint, tenant, CASE endpoint
            WHEN 'erp_projects' THEN project_id WHEN 'erp_units' THEN unit_id ELSE employee_id END
        ORDER BY page_id DESC, position DESC
    )
), totals AS (
    SELECT tenant, project_id,
        sum(number) FILTER (endpoint = 'erp_budget') AS budget,
        sum(number) FILTER (endpoint = 'erp_resources') AS hours,
        count(DISTINCT employee_id) FILTER (endpoint = 'erp_resources') AS staff
    FROM exported
    WHERE endpoint IN ('erp_projects', 'erp_budget', 'erp_resources') AND project_id IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, p.record->>'projectName' AS project_name, p.leader_id,
    u.record->>'unitName' AS unit_name
FROM totals t
LEFT JOIN current p
    ON p.endpoint = 'erp_projects' AND p.tenant = t.tenant AND p.project_id = t.project_id
LEFT JOIN current e
    ON e.endpoint = 'erp_employees' AND e.tenant = t.tenant AND e.employee_id = p.leader_id
LEFT JOIN current u ON u.endpoint = 'erp_units' AND u.tenant = t.tenant AND u.unit_id = e.unit_id
"""
