"""Import the backbone files into catalog tables that are published atomically.

The catalog cannot swap multiple tables at once. Each import therefore writes a new ``import_id``
partition to the managed tables in ``{database}_imports``, then commits by appending that ID to
``finished``. Views of the same names in ``{database}`` expose the latest committed import, so this
single append publishes the taxa, the names and both indexes. An earlier failure publishes nothing.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.jobs.taxonomy.name_index import build_indexes, vernacular_id
from fieldlake.operators.columns import column
from fieldlake.session import run_concurrently, materialize
from fieldlake.sinks.layout import COMPRESSION
from fieldlake.sources.delimited import read_tab_separated
from fieldlake.sources.tables import SCHEMAS
from fieldlake.sources.zips import extract_members
from fieldlake.storage import new_run_id

FILES = {"taxa": "Taxon.tsv", "vernacular_names": "VernacularName.tsv"}

# Maps the Darwin Core terms used in published backbone headers to column names.
DARWIN_CORE_TERMS = {
    "taxonID": "taxon_id",
    "parentNameUsageID": "parent_id",
    "acceptedNameUsageID": "accepted_id",
    "scientificName": "scientific_name",
    "canonicalName": "canonical_name",
    "taxonRank": "taxon_rank",
    "taxonomicStatus": "taxonomic_status",
    "vernacularName": "vernacular_name",
    "source": "checklist",
}


def read_backbone(
    spark: SparkSession, source: str, escaped: bool = False
) -> list[DataFrame]:
    """Read the taxa and common names from a directory or zip archive."""
    is_zip = source.lower().endswith(".zip")
    folder = extract_members(spark, source, list(FILES.values())) if is_zip else source
    return [
        read_tab_separated(
            spark, f"{folder}/{file}", SCHEMAS[table], DARWIN_CORE_TERMS, escaped
        )
        for table, file in FILES.items()
    ]


def _evolve_and_align_schema(rows: DataFrame, table: str) -> DataFrame:
    """Add any new columns to the table and return ``rows`` aligned to its schema.

    A column whose type conflicts with earlier imports is renamed to ``{name}_{type}``.
    """
    spark = rows.sparkSession
    table_types = {
        name.lower(): data_type for name, data_type in spark.table(table).dtypes
    }
    rows = rows.toDF(
        *(
            n if table_types.get(n.lower(), t) == t else f"{n}_{t}"
            for n, t in rows.dtypes
        )
    )
    if new_fields := [
        field
        for field in rows.schema.toNullable()
        if field.name.lower() not in table_types
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    source_cols = {name.lower() for name in rows.columns}
    target_cols = spark.table(table).drop("import_id").columns
    return rows.select(
        *(column(c) if c.lower() in source_cols else F.lit(None) for c in target_cols)
    )


def _append_import(rows: DataFrame, table: str, import_id: str) -> None:
    """Write an import with a static partition insert, which preserves row order in the files."""
    columns_ddl = rows.schema.toNullable().toDDL()
    rows.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, import_id string) "
        f"USING parquet OPTIONS (compression '{COMPRESSION}') PARTITIONED BY (import_id)"
    )
    insert_sql = f"INSERT INTO {table} PARTITION (import_id = '{import_id}') SELECT * FROM {{rows}}"
    rows.sparkSession.sql(insert_sql, rows=_evolve_and_align_schema(rows, table))


def import_backbone(
    spark: SparkSession, source: str, database: str, escaped: bool = False
) -> None:
    """Atomically publish ``taxon``, ``vernacular_name`` and an ``_index`` of each to a database.

    Files are range-partitioned by taxon ID, and common names are sorted by language within each
    file, so Parquet statistics allow data skipping on either column. ``escaped`` is passed to
    ``read_tab_separated``.
    """
    imports_db = f"{database}_imports"
    import_id = new_run_id()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = f"{spark.catalog.getDatabase(database).locationUri}/imports"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {imports_db} LOCATION {{location}}",
        location=location,
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {imports_db}.finished (import_id string) USING parquet"
    )
    source_dfs = read_backbone(spark, source, escaped)
    taxa, names = run_concurrently(
        spark, [partial(materialize, df) for df in source_dfs]
    )
    tables = {
        "taxon": taxa.orderBy("taxon_id"),
        "vernacular_name": (
            names.withColumn("vernacular_id", vernacular_id())
            .repartitionByRange("taxon_id", "vernacular_id")
            .sortWithinPartitions("language", "taxon_id")
        ),
        **build_indexes(taxa, names),
    }
    write_tasks = [
        partial(_append_import, tables[name], f"{imports_db}.{name}", import_id)
        for name in tables
    ]
    run_concurrently(spark, write_tasks)
    for name in tables:
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * EXCEPT (import_id) "
            f"FROM {imports_db}.{name} WHERE import_id = (SELECT max(import_id) FROM {imports_db}.finished)"
        )
    spark.sql(f"INSERT INTO {imports_db}.finished VALUES ('{import_id}')")
