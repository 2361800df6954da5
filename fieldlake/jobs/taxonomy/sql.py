"""DuckDB reference SQL for independently cross-checking the taxonomy queries."""

NAME_POSTINGS_SQL = r"""
WITH names AS (
    SELECT 'taxon' AS index_name, taxon_id::VARCHAR AS document_id, canonical_name AS name FROM taxa
    UNION ALL
    SELECT 'vernacular_name', concat_ws('|', taxon_id, language, vernacular_name),
        max(vernacular_name)
    FROM vernacular_names GROUP BY 2
), words AS (
    SELECT *, unnest(regexp_extract_all(strip_accents(lower(name)), '\pL+')) AS term FROM names
)
SELECT index_name, document_id, term, count(*)::INT AS term_count,
    sum(count(*)) OVER (PARTITION BY index_name, document_id)::INT AS document_length,
    count(*) OVER (PARTITION BY index_name, term) AS document_frequency
FROM words GROUP BY index_name, document_id, term
"""

RANKED_NAMES_SQL = f"""
WITH postings AS (
    SELECT *, count(DISTINCT document_id) OVER () AS n,
        sum(term_count) OVER () / count(DISTINCT document_id) OVER () AS mean_length
    FROM ({NAME_POSTINGS_SQL}) WHERE index_name = 'vernacular_name'
), asked AS (
    SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[a-z]+')) AS term
    FROM unnest(['northern river trout', 'Dwarf MOSS', 'long-tailed vole']) searches(query)
), scored AS (
    SELECT query, document_id, split_part(document_id, '|', 1)::BIGINT AS taxon_id,
        sum(ln(1 + (n - document_frequency + 0.5) / (document_frequency + 0.5)) * 2.2 * term_count
            / (term_count + 1.2 * (0.25 + 0.75 * document_length / mean_length))) AS score
    FROM postings JOIN asked USING (term) GROUP BY 1, 2
)
SELECT query,
    row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, document_id)::INT AS rank,
    document_id, taxon_id, canonical_name, score
FROM scored LEFT JOIN taxa USING (taxon_id)
QUALIFY rank <= 20
"""

PREFERRED_NAMES_SQL = """
SELECT taxon_id, language, canonical_name,
    first(name ORDER BY checklists DESC, name) AS preferred_name,
    max(checklists) AS support, count(*) AS names
FROM (
    SELECT taxon_id, language, lower(trim(vernacular_name, ' ')) AS name,
        count(DISTINCT [checklist]) AS checklists
    FROM vernacular_names WHERE name <> '' GROUP BY ALL
) JOIN taxa USING (taxon_id)
GROUP BY ALL
"""

_AT_RANK = "[t.name FOR t IN passed IF t.rank = '{0}'][1] AS {0}"

LINEAGES_SQL = f"""
WITH RECURSIVE walk AS (
    SELECT taxon_id, parent_id AS next, [taxon_id] AS lineage,
        [struct_pack(rank := taxon_rank, name := canonical_name)] AS passed
    FROM taxa
    UNION ALL
    SELECT walk.taxon_id, parent_id, list_append(lineage, taxa.taxon_id),
        list_append(passed, struct_pack(rank := taxon_rank, name := canonical_name))
    FROM walk JOIN taxa ON taxa.taxon_id = next WHERE NOT list_contains(lineage, next)
)
SELECT taxon_id,
    CASE WHEN next IS NULL THEN 'rooted' WHEN list_contains(lineage, next) THEN 'cycle'
         ELSE 'dangling' END AS outcome,
    len(lineage)::INT - 1 AS depth, lineage,
    {_AT_RANK.format("kingdom")}, {_AT_RANK.format("family")}, {_AT_RANK.format("genus")}
FROM walk QUALIFY len(lineage) = max(len(lineage)) OVER (PARTITION BY taxon_id)
"""

RESOLVED_SYNONYMS_SQL = """
WITH RECURSIVE walk AS (
    SELECT taxon_id, accepted_id AS next, [taxon_id] AS passed FROM taxa WHERE next IS NOT NULL
    UNION ALL
    SELECT walk.taxon_id, accepted_id, list_append(passed, taxa.taxon_id)
    FROM walk JOIN taxa ON taxa.taxon_id = next WHERE NOT list_contains(passed, next)
), ends AS (
    SELECT *, if(next IS NULL, passed[-1], NULL) AS final_id
    FROM walk QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY taxon_id)
)
SELECT ends.taxon_id,
    CASE WHEN next IS NULL THEN 'resolved' WHEN list_contains(passed, next) THEN 'cycle'
         ELSE 'dangling' END AS outcome,
    final_id, canonical_name AS final_name, if(next IS NULL, len(passed)::INT - 1, NULL) AS hops
FROM ends LEFT JOIN taxa ON taxa.taxon_id = final_id
"""
