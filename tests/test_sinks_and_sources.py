"""Tests for sink output, including after failed writes, and for file source readers."""

import zipfile
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldlake.session import run_concurrently, shared_folder
from fieldlake.sinks import key_folders
from fieldlake.sinks.documents import write_documents, write_ordered_lines
from fieldlake.sinks.layout import repartition_for_write, repartition_if_skewed
from fieldlake.sinks.releases import open_release, publish
from fieldlake.sources.delimited import escape_cell, read_tab_separated
from fieldlake.sources.folders import filter_files_by_glob, read_folder
from fieldlake.sources.zips import extract_members
from fieldlake.storage import Location, StateLog, task_file_system, write_unpublished
from tests.support import make_failing_df, make_files_df, make_df, collect_values

ROWS_SCHEMA = "key int, version int, day string"


def data_files(folder):
    return {path for path in Path(folder).rglob("*.parquet")}


@pytest.mark.parametrize("through_arrow", [True, False])
def test_published_partitions_match_native_partitioned_write(
    spark, out, settings, monkeypatch, through_arrow
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    if not through_arrow:
        get_unsupported_fs = partial(
            key_folders.task_file_system, "viewfs://cluster/data"
        )
        monkeypatch.setattr(
            key_folders, "task_file_system", lambda _: get_unsupported_fs()
        )
    df = spark.range(400).selectExpr(
        "id",
        "if(id < 20, array(NULL, 'a/b=c', '50% å', '..')[int(id % 4)], 'hot') AS name",
        "int(id % 2) AS side",
        "array(named_struct('at', timestamp_seconds(id))) AS events",
        "if(id > 9, string(id), NULL) AS note",
    )
    keys = ["name", "side"]
    release = publish(
        out, {"all": df, "none": df.limit(0)}, {"all": keys, "none": keys}
    )
    df.write.partitionBy(*keys).parquet(f"{out}/plain")
    published_dirs, native_dirs = (
        [path.parent.relative_to(folder) for path in data_files(folder)]
        for folder in (release.path("all"), f"{out}/plain")
    )
    assert set(published_dirs) == set(native_dirs)
    assert published_dirs.count(Path("name=hot/side=0")) > 1
    for columns in (df.columns, ["id", "note", "side", "events"], ["side"]):
        expected = sorted(df.select(*columns).collect())
        assert sorted(release["all"].select(*columns).collect()) == expected
        assert sorted(release.scan("all", *columns).collect()) == expected
    assert (
        release["none"].collect() == release.scan("none", *df.columns).collect() == []
    )


def test_small_partition_file_stores_values_only_once(spark, out):
    text_expr = "array_join(transform(sequence(1, 20), n -> sha2(string(id * 20 + n), 256)), '') AS text"
    df = spark.range(6000).selectExpr("least(id, 5) AS key", text_expr)
    release = publish(out, {"texts": df}, {"texts": ["key"]})
    (small_file,) = data_files(f"{release.path('texts')}/key=0")
    assert small_file.stat().st_size < 20 * 64
    large_file = max(
        data_files(release.path("texts")), key=lambda path: path.stat().st_size
    )
    assert pq.read_metadata(large_file).row_group(0).column(0).is_stats_set
    assert sorted(release.scan("texts", "key", "text").collect()) == sorted(
        df.collect()
    )


def test_overlapping_write_attempts_do_not_corrupt_small_file(tmp_path):
    fs, root = task_file_system(f"file:{tmp_path}")
    write_unpublished(fs, root, "a=1/b=2/part", b"fir")
    with open(tmp_path / "a=1/b=2/part", "ab") as straggler:
        write_unpublished(fs, root, "a=1/b=2/part", b"second")
        straggler.write(b"s")
    assert [path.read_bytes() for path in (tmp_path / "a=1/b=2").iterdir()] == [
        b"second"
    ]
    with pytest.raises(FileNotFoundError):
        write_unpublished(fs, f"{root}/moved", "a=1/part", b"late")
    assert not (tmp_path / "moved").exists()


def test_failed_publish_preserves_all_previous_tables(spark, out):
    publish(out, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(out, {"a": spark.range(5), "b": make_failing_df(spark.range(5))})
    release = open_release(spark, out)
    assert (release["a"].count(), release["b"].count()) == (1, 2)


def test_publish_can_overwrite_its_source_table(spark, out):
    first = publish(out, {"a": spark.range(3), "b": spark.range(1)})
    second = publish(
        out, {"a": first["a"].selectExpr("id * 2 AS twice")}, keep_others=True
    )
    assert (
        collect_values(second["a"], "twice") == [0, 2, 4] and second["b"].count() == 1
    )
    (superseded_path,) = second.superseded_paths()
    assert collect_values(spark.read.parquet(superseded_path), "id") == [0, 1, 2]
    assert list(publish(out, {"a": spark.range(0)}).tables) == ["a"]
    assert Location(spark, out).names() == ["a.parquet"]


def test_skewed_partition_is_written_by_multiple_tasks(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id % 50) AS folder")
    task_counts_df = (
        repartition_for_write(df, ["folder"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(collect_values(task_counts_df, "count")) < 2000


def test_temporary_location_rejects_existing_path(spark, tmp_path):
    (tmp_path / "taken").write_text("kept")
    with pytest.raises(FileExistsError), Location(spark, str(tmp_path)).temporary(
        "taken"
    ):
        pass
    assert (tmp_path / "taken").read_text() == "kept"


def test_failed_document_write_does_not_block_others(spark, out):
    Path(out, "taken").mkdir(parents=True)
    documents = [
        ("/a/b.txt", "å"),
        ("../out.txt", "x"),
        (None, "x"),
        ("taken", "x"),
        ("c.gz", "plain"),
    ]
    results_df = write_documents(
        make_df(spark, "path string, content string", documents), out
    )
    assert collect_values(results_df.where("error IS NULL"), "path") == [
        "/a/b.txt",
        "c.gz",
    ]
    written_files = {
        path.name: path.read_text()
        for path in Path(out).parent.rglob("*")
        if path.is_file()
    }
    assert written_files == {"b.txt": "å", "c.gz": "plain"}


def test_repartitions_only_skewed_input(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(100 * cores, numPartitions=cores)
    assert repartition_if_skewed(balanced_df) is balanced_df
    repartitioned_df = repartition_if_skewed(balanced_df.coalesce(1))
    assert (
        max(
            collect_values(
                repartitioned_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        <= 200
    )
    assert collect_values(repartitioned_df) == collect_values(balanced_df)


def test_lines_from_multiple_tasks_merge_into_one_ordered_file(spark, out, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = spark.range(500).withColumn("line", F.col("id").cast("string"))
    write_ordered_lines(lines_df.limit(1), ["id"], f"{out}/list.txt")
    write_ordered_lines(lines_df, [F.desc("id")], f"{out}/list.txt", "head\n", "tail")
    with pytest.raises(Exception, match="stopped on purpose"):
        write_ordered_lines(make_failing_df(lines_df), ["id"], f"{out}/list.txt")
    assert Path(out, "list.txt").read_text().split() == [
        "head",
        *map(str, range(499, -1, -1)),
        "tail",
    ]
    assert [path.name for path in Path(out).glob("[!.]*")] == ["list.txt"]


def test_state_log_returns_latest_saved_state(spark, out):
    log = StateLog(Location(spark, out))
    assert log.latest() == {}
    for number in range(11):
        log.save({"number": number})
    assert log.latest() == {"number": 10}


def test_concurrent_state_updates_are_not_lost(spark, out):
    log = StateLog(Location(spark, out))
    run_concurrently(
        spark,
        [partial(log.update, lambda state: {"runs": state.get("runs", 0) + 1})] * 24,
    )
    assert log.latest() == {"runs": 24}


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_folder_loads_files_recursively(spark, out):
    Path(out, "a b").mkdir(parents=True)
    Path(out, "a b/100%.txt").write_text("å")
    Path(out, "c[1].jpg").write_bytes(b"\xff\xd8")
    files_df = read_folder(spark, out, prefix="in/")
    assert collect_values(files_df, "path", "body") == [
        ("in/a b/100%.txt", "å"),
        ("in/c[1].jpg", None),
    ]
    assert collect_values(read_folder(spark, f"{out}/c[1].jpg"), "path") == ["c[1].jpg"]


def test_glob_wildcards_do_not_cross_directory_levels(spark):
    paths = ["a/x/m.yml", "a/x/y/m.yml", "a/x/m.yml.bak", "b/a/x/m.yml", "a/x/mayml"]
    files_df = make_files_df(spark, dict.fromkeys(paths, ""))
    assert collect_values(filter_files_by_glob(files_df, "a/*/m.yml"), "path") == [
        "a/x/m.yml"
    ]


def test_escaped_text_round_trips_through_zipped_tsv(spark, out):
    values = [None, "", r"\N", ' "a" ', "a\tb\r\nc", "\\t\\", "魚"]
    df = make_df(spark, "id bigint, name string", enumerate(values))
    lines_df = df.withColumn(
        "line", F.concat_ws("\t", "id", escape_cell(F.col("name")))
    )
    write_ordered_lines(lines_df, ["id"], f"{out}/names.tsv", "id\tname\n")
    with zipfile.ZipFile(f"{out}/names.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.write(f"{out}/names.tsv", "names.tsv")
    folder = extract_members(spark, f"{out}/names.zip", ["names.tsv"])
    result_df = read_tab_separated(
        spark, f"{folder}/names.tsv", "id bigint, name string", escaped=True
    )
    assert collect_values(result_df, "id", "name") == list(enumerate(values))


def test_reads_multipart_tsv_with_repeated_headers(spark, out, settings):
    settings({"spark.sql.files.maxPartitionBytes": "40"})
    Path(out).mkdir()
    for part in range(2):
        lines = (f"name {number}\t{number}\n" for number in range(part, 40, 2))
        Path(out, f"part-{part}").write_text("name\tid\n" + "".join(lines))
    result_df = read_tab_separated(spark, out, "id bigint, name string")
    assert collect_values(result_df, "id", "name") == [
        (number, f"name {number}") for number in range(40)
    ]
