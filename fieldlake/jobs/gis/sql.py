"""DuckDB reference query used to independently cross-check mapset registration."""

MAPSET_DATASETS_SQL = """
SELECT dataset_id, mapset, layers,
    CASE WHEN id IS NULL THEN 'create'
         WHEN title = mapset AND held.version = '20250630' THEN 'skip' ELSE 'update' END AS action,
    '20250630' AS version, if(id IS NULL, '500300', project_id) AS project_id
FROM (
    SELECT split_part(trim(replace(trim(file, '"'), '/srv/gisdata', ''), '/'), '/', 2) AS mapset,
        'grass-' || mapset AS dataset_id, count(*) AS layers
    FROM gis_layers WHERE file IS NOT NULL GROUP BY 1
) LEFT JOIN catalog_datasets held ON id = dataset_id
"""
