"""End-to-end tests for the CLI, from argument parsing to written output."""

import json
import zipfile
from pathlib import Path

import pytest

from fieldlake.cli import main
from fieldlake.commands import discover_queries
from fieldlake.settings import Publisher
from fieldlake.sinks.releases import open_release
from fieldlake.sources.tables import SCHEMAS
from tests.support import make_df, page, make_pages_df, collect_values, write_files


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory):
    """Return a directory containing an empty Parquet dataset for every input table."""
    data_dir = tmp_path_factory.mktemp("empty-tables")
    for name in SCHEMAS:
        make_df(spark, name, []).coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_input_tables(spark, no_data, name):
    result_df = discover_queries()[name](spark, no_data)
    if name == "published_tables_refresh":
        assert collect_values(result_df, "table_rows") == [0] * 20
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize(
    "arguments",
    [
        "query --name resource_extents",
        "portal-packages",
        "portal-analytics",
        "business-system",
        "portraits",
        "publications-load --today 2025-06-30",
        "reference-lists --lists persons",
        "publications-filter --name books --filters status=A",
        "publications-search --name books --parameters status=A --enrich --mark-run",
        "publications-per-researcher --trial",
        "catalog-records --limit 3",
        "catalog-collections --describe-in en",
        "outbox --kind records",
        "gis-register --project 1 --base-folder /gis",
        "service-tables",
        "service-dashboards",
        "archives --project 1 --skip data records",
        "stations-responses",
        "stream --job water --max-bytes-per-batch 1000",
    ],
)
def test_command_writes_output(no_data, out, arguments):
    main([*arguments.split(), "--data", no_data, "--output", out])
    assert any(Path(out).iterdir())


@pytest.mark.parametrize(
    "arguments",
    [
        "portal-packages --output unused",
        "query --name unknown",
        "stations-load --database unused --feeds tags --yesterday",
    ],
)
def test_invalid_arguments_exit_with_usage_error(spark, arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and "error:" in capsys.readouterr().err


def test_catalog_maps_writes_to_output_file(no_data, out):
    main(
        [
            "catalog-maps",
            "--data",
            no_data,
            "--icon",
            "i.png",
            "--output",
            f"{out}/maps.json",
        ]
    )
    assert json.loads(Path(out, "maps.json").read_text()) == {
        "maps": [],
        "icon": "i.png",
    }


def test_catalog_schema_writes_to_output_file(no_data, out):
    main(["catalog-schema", "--data", no_data, "--output", f"{out}/schema.json"])
    assert json.loads(Path(out, "schema.json").read_text()) == {
        "type": "struct",
        "fields": [],
    }


def test_files_option_reads_directory_instead_of_stored_files(spark, tmp_path, out):
    metadata_path = tmp_path / "tree/services/gis/app/metadata.yml"
    metadata_path.parent.mkdir(parents=True)
    metadata_path.write_text("title: Maps")
    main(["service-tables", "--files", str(tmp_path / "tree"), "--output", out])
    assert collect_values(open_release(spark, out)["service"], "id", "title") == [
        ("gis__app", "Maps")
    ]


def test_genotype_sheets_normalizes_xlsx_workbooks(spark, tmp_path, out):
    header = ["Fluidigm#", "GenlabID", "Guid", "PopID", "Vassdrags#", "Mk01"]
    header_cells = "".join(
        f'<c t="s"><v>{index}</v></c>' for index in range(len(header))
    )
    data_cells = '<c r="B3" t="inlineStr"><is><t>F1</t></is></c><c r="F3"><v>4</v></c><c><v>1</v></c>'
    parts = {
        "workbook.xml": '<w xmlns:r="urn:r"><sheet name="Notes"/><sheet name="SNP" r:id="2"/></w>',
        "_rels/workbook.xml.rels": '<links><link Id="2" Target="worksheets/b.xml"/></links>',
        "sharedStrings.xml": f"<sst>{''.join(f'<si><t>{name}</t></si>' for name in header)}</sst>",
        "worksheets/b.xml": (
            f'<w><sheetData><row r="1">{header_cells}</row><row r="3">{data_cells}</row></sheetData></w>'
        ),
    }
    source_dir = tmp_path / "books"
    source_dir.mkdir()
    (source_dir / "cut.xlsx").write_text("made up for the test: not a workbook")
    with zipfile.ZipFile(source_dir / "fish.xlsx", "w") as workbook:
        for name, text in parts.items():
            workbook.writestr(f"xl/{name}", text)
    main(
        [
            "genotype-sheets",
            "--source",
            str(source_dir),
            "--sheet",
            "SNP",
            "--output",
            out,
        ]
    )
    release = open_release(spark, out)
    columns = ("row_number", "fish_id", "Mk01_Allele1", "Mk01_Allele2")
    assert collect_values(release["wide"], *columns) == [(2, "F1", 4, 1)]
    assert collect_values(release["rejected_sheets"], "path") == ["cut.xlsx"]


def test_publisher_is_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.fieldlake.organization", "River Trust")
    session.conf.set("spark.fieldlake.map_server_url", "")
    assert Publisher.of_session(session) == Publisher(
        "River Trust", map_server_url=None
    )


def test_check_crawls_fails_on_incomplete_or_missing_crawls(spark, out):
    make_pages_df(
        spark,
        page("assets", {"_page": {"total": 1}, "data": [{}]}),
        page("packages", {"result": {"count": 2, "results": [{}]}}),
        page("persons", {"hits": [], "nextResults": "lost"}, page_offset=0),
    ).write.parquet(f"{out}/api_pages.parquet")
    base_args = ["check-crawls", "--data", out, "--endpoints", "assets"]
    main(base_args)
    with pytest.raises(SystemExit, match="Incomplete crawls: 2"):
        main([*base_args, "packages", "persons"])
    with pytest.raises(SystemExit, match="Nothing has landed for projects"):
        main([*base_args, "projects"])


def test_plate_stream_processes_each_file_once(spark, tmp_path, out):
    landing_dir = tmp_path / "lab/plates"
    landing_dir.mkdir(parents=True)
    for name in ("a", "b"):
        (landing_dir / f"{name}.csv").write_text(
            f"Run\n\nSettings\n\nCalls\nAssays\n,,G1\nS1,{name},A:G"
        )
        main(
            [
                "stream",
                "--job",
                "plates",
                "--files",
                str(landing_dir.parent),
                "--output",
                out,
            ]
        )
    calls = collect_values(spark.read.parquet(f"{out}/calls"), "path", "genlab_id")
    assert calls == [("plates/a.csv", "a"), ("plates/b.csv", "b")]


def test_trained_model_predicts_populations_for_new_sheet(spark, tmp_path):
    header = "Fluidigm#\tGenlabID\tGuid\tPopID\tVassdrags#\tMk01\t\n"
    lines = {
        "known": "\t\t\tnorth\t\tA\tA\n\t\t\tsouth\t\tG\tG\n",
        "caught": "\t\t\t\t\tG\tG\n",
    }
    for name, flags in {"known": ["--train"], "caught": []}.items():
        sheet_path = tmp_path / f"{name}.tsv"
        output_dir = str(tmp_path / name)
        sheet_path.write_text(header + lines[name])
        main(["genotype-sheets", "--source", str(sheet_path), "--output", output_dir])
        path_args = [
            "--genotypes",
            output_dir,
            "--model",
            str(tmp_path / "model"),
            "--output",
            output_dir,
        ]
        main(["populations", *path_args, *flags])
    assert collect_values(
        open_release(spark, output_dir)["predictions"], "predicted_pop"
    ) == ["south"]


def test_name_search_finds_taxa_in_imported_backbone(spark, tmp_path, capsys):
    (tmp_path / "Taxon.tsv").write_text(
        "taxonID\tcanonicalName\n1\tSalmo trutta\n2\tLutra lutra\n"
    )
    names_tsv = "taxonID\tvernacularName\tlanguage\n1\tBrown trout\ten\n2\tOtter\ten\n"
    (tmp_path / "VernacularName.tsv").write_text(names_tsv)
    main(["backbone", "--source", str(tmp_path), "--database", "searched"])
    main(["name-search", "--database", "searched", "--queries", "TROUT"])
    stdout = capsys.readouterr().out
    assert "Salmo trutta" in stdout and "Lutra" not in stdout


def test_plate_report_conversion_is_idempotent_across_source_paths(
    spark, tmp_path, out
):
    def convert(source):
        main(
            [
                "plate-reports",
                "--source",
                f"{tmp_path}/plates/{source}",
                "--output",
                out,
            ]
        )
        rejected_df = open_release(spark, out)["rejected_reports"]
        return (
            collect_values(spark.read.parquet(f"{out}/calls"), "genlab_id"),
            rejected_df.count(),
        )

    reports = {
        f"{year}/plate1.csv": f"a\n\nb\n\nc\nd\n,,G1\nS1,{year},A:G"
        for year in (2024, 2025)
    }
    write_files(tmp_path / "plates", reports | {"2024/empty.csv": ""})
    assert convert("2024") == (["2024"], 1)
    for source in ("2025/plate1.csv", "", "2024/plate1.csv"):
        assert convert(source) == (["2024", "2025"], 1)


def test_rejects_empty_files_and_reads_underscore_directories(spark, tmp_path, out):
    contents = {"a": "title: A", "b": "", "_c": "title: C"}
    write_files(
        tmp_path,
        {f"in/services/{name}/m/metadata.yml": contents[name] for name in contents},
    )
    main(["service-tables", "--files", f"{tmp_path}/in", "--output", out])
    release = open_release(spark, out)
    assert collect_values(release["raw"], "project") == ["_c", "a"]
    assert collect_values(release["rejected_files"]) == [
        ("services/b/m/metadata.yml", "not a mapping")
    ]


def test_stations_load_exits_with_error_when_site_fails(spark, tmp_path):
    table_dir = tmp_path / "station_readings.parquet"
    write_files(
        table_dir, {"site_code=S02/cut.parquet": "made up for the test: not Parquet"}
    )
    arguments = (
        f"--data {tmp_path} --database failed_load --feeds tags --all-sites".split()
    )
    with pytest.raises(SystemExit, match="S02"):
        main(["stations-load", *arguments])
