"""DuckDB SQL equivalents of the publication queries, used as an independent cross-check."""

from fieldlake.sources.sql import PAGE_RECORDS_SQL

_YEAR_SLICES = (
    "endpoint = 'publications' AND try_cast(segment AS INT) BETWEEN 1979 AND 2025"
)

LOADED_PUBLICATIONS_SQL = f"""
SELECT record->>'id' AS id, record->>'identifier' AS identifier, record->>'status' AS status,
    record->>'$.entityDescription.mainTitle' AS main_title,
    record->>'$.entityDescription.language' AS language,
    record->>'$.entityDescription.publicationDate.year' AS publication_year,
    coalesce(json_array_length(record, '$.entityDescription.contributors'), 0)::INT AS contributors,
    [item->>'sourceName' FOR item IN json_extract(record, '$.additionalIdentifiers[*]')]
        AS identifier_sources,
    [item->>'value' FOR item IN json_extract(record, '$.additionalIdentifiers[*]')]
        AS identifier_values,
    [item->>'id' FOR item IN json_extract(record, '$.projects[*]')] AS project_ids
FROM ({PAGE_RECORDS_SQL.format(path="$.hits", condition=_YEAR_SLICES)})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, position DESC) = 1
"""

CHANNELS_AND_DATES_SQL = r"""
WITH parsed AS (
    SELECT row_id, try_cast(entity_description__reference AS JSON) AS ref,
        json_extract_string(
            try_cast(entity_description__publication_date AS JSON), ['year', 'month', 'day']
        ) AS parts
    FROM publications
), dated AS (
    SELECT *,
        try(CASE WHEN parts[2] IS NULL OR parts[3] IS NULL THEN make_date(parts[1]::INT, 1, 1)
                 ELSE make_date(parts[1]::INT, parts[2]::INT, parts[3]::INT) END) AS formed,
        len([part FOR part IN parts IF NOT regexp_full_match(part, '\d{1,4}')]) > 0
            OR parts[1] IS NOT NULL AND coalesce(year(formed), 0) = 0 AS is_bad
    FROM parsed
)
SELECT row_id, ref->>'$.doi' AS doi_url,
    ref->>'$.publicationInstance.type' AS pub_instance_type,
    ref->>'$.publicationInstance.volume' AS volume,
    ref->>'$.publicationContext.identifier' AS ctx_identifier,
    ref->>'$.publicationContext.year' AS ctx_year,
    ref->>'$.publicationContext.name' AS ctx_name,
    ref->>'$.publicationContext.type' AS ctx_type,
    ref->>'$.publicationContext.seriesNumber' AS series_number,
    ref->>'$.publicationContext.series.name' AS series_name,
    ref->>'$.publicationContext.series.printIssn' AS ctx_print_issn,
    ref->>'$.publicationContext.series.onlineIssn' AS online_issn,
    parts[1] AS publication_year,
    if(is_bad, NULL, try_cast(parts[2] AS INT)) AS publication_month,
    if(is_bad, NULL, try_cast(parts[3] AS INT)) AS publication_day,
    if(is_bad, NULL, formed) AS publication_date,
    coalesce(is_bad, false) AS bad_date
FROM dated
"""

_HANDLE = "first(value ORDER BY list_idx) FILTER (source_name = '{}')"

HANDLES_SQL = f"""
SELECT row_id,
    {_HANDLE.format("hub@agency")} AS hub_agency_handle,
    {_HANDLE.format("hub@repo")} AS hub_repo_handle,
    {_HANDLE.format("registry@home")} AS registry_home_handle,
    {_HANDLE.format("repo@home")} AS repo_home_handle,
    {_HANDLE.format("hub@nnull")} AS hub_null_handle,
    {_HANDLE.format("registry@north")} AS registry_north_handle,
    {_HANDLE.format("registry@water")} AS registry_water_handle,
    {_HANDLE.format("registry@farm")} AS registry_farm_handle
FROM publications LEFT JOIN publication_identifiers ON parent_row_id = row_id
GROUP BY row_id
"""

_CONTRIBUTORS = """
SELECT row_id, identifier, unnest(people) AS person, generate_subscripts(people, 1) AS listed_at
FROM (
    SELECT *, json_extract(try_cast(entity_description__contributors AS JSON), '$[*]') AS people
    FROM publications
)
"""

AUTHOR_STRINGS_SQL = f"""
WITH named AS (
    SELECT row_id, person->>'$.identity.name' AS name, string_split(name, ' ') AS words,
        list_position([
            regexp_full_match(lower(word), 'van|von|der|den|de|del|da|di|la|le|du|ter|ten')
            FOR word IN words
        ], true) AS particle,
        row_number() OVER (
            PARTITION BY row_id ORDER BY (person->>'sequence')::DOUBLE NULLS LAST, listed_at
        ) AS place,
        count(*) OVER (PARTITION BY row_id) AS people
    FROM ({_CONTRIBUTORS})
)
SELECT row_id,
    string_agg(
        CASE place WHEN 1 THEN '' WHEN people THEN ' & ' ELSE ', ' END
        || if(particle IS NULL, words[-1], array_to_string(words[particle:], ' '))
        || ', ' || words[1][1] || '.'
        || if(coalesce(particle - 1, len(words)) >= 3, words[2][1] || '.', ''),
        '' ORDER BY place
    ) AS citation_contributors_names,
    string_agg(name, ', ' ORDER BY place) AS contributors_names
FROM publications LEFT JOIN named USING (row_id)
GROUP BY row_id
"""

ENRICHED_PUBLICATIONS_SQL = f"""
SELECT * FROM publications
JOIN ({CHANNELS_AND_DATES_SQL}) USING (row_id)
JOIN ({HANDLES_SQL}) USING (row_id)
JOIN ({AUTHOR_STRINGS_SQL}) USING (row_id)
"""

ACADEMIC_RECORDS_SQL = f"""
SELECT DISTINCT id, entity_description__main_title AS main_title, publication_date,
    pub_instance_type, online_issn, ctx_print_issn, doi_url, hub_agency_handle,
    citation_contributors_names
FROM ({ENRICHED_PUBLICATIONS_SQL})
WHERE publication_date <= DATE '2025-06-30'
    AND (lower(pub_instance_type) IN ('academicarticle', 'academicmonograph')
         OR online_issn = '0000-2000' OR ctx_print_issn = '0000-1001')
"""

SALMON_RIVER_RECORDS_SQL = rf"""
SELECT identifier, row_id, entity_description__main_title AS main_title, pub_instance_type,
    publication_year, publication_date, registry_home_handle, contributors_names
FROM ({ENRICHED_PUBLICATIONS_SQL})
WHERE identifier IS NOT NULL AND status = 'PUBLISHED'
    AND entity_description__language IN ('en', 'nb')
    AND pub_instance_type IS DISTINCT FROM 'DataSet'
    AND (main_title ILIKE '%river%' OR entity_description__abstract ILIKE '%salmon%')
    AND regexp_full_match(publication_year, '\d\d\d\d')
    AND publication_year >= '2000' AND publication_year < '2025'
QUALIFY row_id = min(row_id) OVER (PARTITION BY identifier)
"""

_AUTHORSHIPS = f"""
SELECT researcher_id, identifier, min(row_id) AS row_id
FROM ({_CONTRIBUTORS}) JOIN employees
    ON (person->>'$.identity.id') = 'https://api.research.example/person/' || researcher_id
WHERE identifier IS NOT NULL
GROUP BY ALL
"""

RESEARCHER_RECORDS_SQL = f"""
SELECT researcher_id, p.identifier, p.row_id, entity_description__main_title AS main_title,
    (SELECT count(*) FROM publication_identifiers WHERE parent_row_id = p.row_id) AS identifier_rows
FROM ({_AUTHORSHIPS}) a JOIN publications p ON p.row_id = a.row_id
"""

RESEARCHER_ID_COVERAGE_SQL = """
SELECT if(researcher_id IS NULL, 'missing', 'researcher_id') AS finding,
    if(researcher_id IS NULL, firstname || ' ' || lastname, researcher_id::VARCHAR) AS entry,
    count(*) AS employee_rows,
    (SELECT count(*) FROM employees) AS total_rows,
    (SELECT count(*) FROM employees WHERE researcher_id IS NULL) AS missing_rows
FROM employees GROUP BY 1, 2
"""

YEARLY_OUTPUT_SQL = f"""
SELECT *, sum(publications) OVER (PARTITION BY researcher_id ORDER BY year)::BIGINT AS cumulative
FROM (
    SELECT researcher_id, year(publication_date)::INT AS year, count(*) AS publications,
        count(*) FILTER (lower(pub_instance_type) = 'academicarticle') AS articles,
        count(nullif(doi_url, '')) AS with_doi
    FROM ({_AUTHORSHIPS}) JOIN ({CHANNELS_AND_DATES_SQL}) USING (row_id)
    WHERE publication_date <= DATE '2025-06-30'
    GROUP BY 1, 2
)
"""

COAUTHOR_PAIRS_SQL = f"""
WITH credited AS (
    SELECT *, count(*) OVER (PARTITION BY researcher_id) AS records FROM ({_AUTHORSHIPS})
)
SELECT a.researcher_id AS researcher_a, b.researcher_id AS researcher_b, count(*) AS joint,
    a.records AS publications_a, b.records AS publications_b,
    count(*) / (a.records + b.records - count(*)) AS jaccard
FROM credited a JOIN credited b ON a.identifier = b.identifier AND a.researcher_id < b.researcher_id
GROUP BY a.researcher_id, b.researcher_id, a.records, b.records
"""
