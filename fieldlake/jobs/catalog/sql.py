"""DuckDB reference SQL for independently cross-checking the catalog queries."""

_DATASET_METADATA_CTE = """
WITH datasets AS (
    SELECT id AS dataset_id, title AS dataset_title, try_cast(metadata AS JSON) AS about
    FROM catalog_datasets WHERE len(json_keys(about)) > 0
), resources AS (
    SELECT * FROM catalog_resources JOIN datasets USING (dataset_id)
    WHERE kind IN ('raster', 'tabular')
)
"""
_JSON_ITEMS_SUBQUERY = """(
    SELECT dataset_id, unnest(json_extract(about, '$.{0}[*]')) AS item,
        generate_subscripts(json_extract(about, '$.{0}[*]'), 1) AS place
    FROM datasets
)"""

RESOURCE_ABSTRACTS_SQL = f"""{_DATASET_METADATA_CTE}
SELECT id AS resource_id, abstract_lang, rights_lang, text || chr(10) || description AS abstract,
    rights, rights_url
FROM resources
LEFT JOIN (
    SELECT dataset_id, item->>'lang' AS abstract_lang,
        string_agg(item->>'description', chr(10) ORDER BY place) AS text
    FROM {_JSON_ITEMS_SUBQUERY.format("descriptions")}
    WHERE (item->>'descriptionType') = 'Abstract' GROUP BY 1, 2
) USING (dataset_id)
LEFT JOIN (
    SELECT dataset_id, item->>'lang' AS rights_lang,
        first(item->>'rights' ORDER BY place) AS rights,
        first(item->>'rightsURI' ORDER BY place) AS rights_url
    FROM {_JSON_ITEMS_SUBQUERY.format("rightsList")} GROUP BY 1, 2
) USING (dataset_id)
"""

DATASET_KEYWORDS_SQL = f"""{_DATASET_METADATA_CTE}
SELECT dataset_id, coalesce(scheme, 'default') AS scheme_key, 'theme' AS keywords_type,
    coalesce(subjects, []) AS keywords, if(uri IS NULL, NULL, scheme) AS vocabulary_name,
    uri AS vocabulary_url
FROM datasets LEFT JOIN (
    SELECT dataset_id, item->>'subjectScheme' AS scheme, item->>'schemeURI' AS uri,
        list(item->>'subject' ORDER BY place) AS subjects, max(place) AS last_place
    FROM {_JSON_ITEMS_SUBQUERY.format("subjects")} GROUP BY 1, 2, 3
) USING (dataset_id)
QUALIFY row_number() OVER (PARTITION BY dataset_id, scheme_key ORDER BY last_place DESC) = 1
"""

COLLECTION_DESCRIPTIONS_SQL = f"""{_DATASET_METADATA_CTE}
SELECT id AS resource_id, lang, coalesce(description || chr(10) || sections, '') AS description,
    [item->>'subject' FOR item IN json_extract(about, '$.subjects[*]')] AS keywords
FROM resources LEFT JOIN (
    SELECT dataset_id, item->>'lang' AS lang,
        string_agg(
            '# ' || (item->>'descriptionType') || chr(10) || (item->>'description'),
            chr(10) ORDER BY place
        ) AS sections
    FROM {_JSON_ITEMS_SUBQUERY.format("descriptions")} GROUP BY 1, 2
) USING (dataset_id)
"""

TITLE_MATCHES_SQL = f"""{_DATASET_METADATA_CTE}, tested AS (
    SELECT *, title LIKE '%' || term || '%' AS own, dataset_title LIKE '%' || term || '%' AS parent
    FROM (SELECT *, unnest(['river', 'Salmon', '100%r']) AS term FROM resources)
)
SELECT term, id AS resource_id, kind,
    CASE WHEN own AND parent THEN 'both' WHEN own THEN 'resource' ELSE 'dataset' END AS matched_on,
    coalesce([layer.name FOR layer IN datatables], []) AS layers
FROM tested WHERE own OR parent
"""

DATASET_CONTACTS_SQL = """
WITH numbered AS (
    SELECT dataset_id, lower(listed[1]) || listed[2:] AS role, individual_name, email,
        row_number() OVER (
            PARTITION BY dataset_id, role ORDER BY individual_name NULLS LAST, contribution_id
        )::INT AS role_order
    FROM (
        SELECT *, last_name || ', ' || first_name AS individual_name,
            unnest(string_split(rtrim(ltrim(roles, '{'), '}'), ',')) AS listed
        FROM catalog_contributions
    )
)
SELECT dataset_id, role, role_order, concat_ws('_', role, nullif(role_order, 1)) AS contact_key,
    individual_name, 'Example Institute' AS organization,
    if(contact_key = 'pointOfContact', 'post@institute.example', email) AS email
FROM (
    SELECT * FROM numbered
    UNION ALL
    SELECT dataset_id, 'pointOfContact', '', NULL, 1 FROM numbered
    GROUP BY dataset_id HAVING NOT bool_or(role = 'pointOfContact')
)
"""

LISTED_MAPS_SQL = """
SELECT id, row_number() OVER (ORDER BY title NULLS LAST, id) AS position, title,
    coalesce(description, '') AS description, uri AS url
FROM catalog_resources WHERE kind = 'map' AND map_type = 'inhouse'
"""
