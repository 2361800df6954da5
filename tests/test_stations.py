"""Tests for batch and streaming loads and exports of station feeds, including restart recovery."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldlake.jobs.genetics.plates import parse_plate_calls
from fieldlake.jobs.stations import fish, queries, sql
from fieldlake.jobs.stations.feeds import FEEDS, TAGS, VOLTAGE
from fieldlake.jobs.stations.responses import load_site_responses
from fieldlake.sources.tables import stream_table
from fieldlake.streaming import stations as streams
from fieldlake.streaming.plates import convert_landing_reports
from fieldlake.streaming.running import StreamJob
from tests.support import (
    NOON,
    assert_same_rows,
    make_files_df,
    make_df,
    page,
    make_pages_df,
    collect_values,
)


def make_delivery(arrival_id, feed, hour, run=0, site="S01", **overrides):
    """Build a record timed ``hour`` hours after noon, fetched ``run`` days after the first run."""
    event_time = None if hour is None else NOON + timedelta(hours=hour)
    return {
        "arrival_id": arrival_id,
        "fetched_at": NOON + timedelta(days=run + 1),
        "feed": feed,
        "site_code": site,
        "reader": {"serial": "R1", "site": {"slug": site.lower()}},
        "detected_at" if feed == TAGS else "read_at": event_time,
    } | overrides


def make_readings_df(spark, *deliveries):
    return make_df(spark, "station_readings", deliveries)


def stored_ids(spark, path):
    return collect_values(spark.read.parquet(path), "arrival_id")


def test_approx_distinct_fish_is_within_tolerance(tables):
    exact_counts = tables.sql(sql.EXACT_FISH_COUNTS_SQL)
    estimates = {
        (row["site_code"], row["day"]): row
        for row in tables.run(queries.approx_distinct_fish)
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["site_code"], row["day"]]
        assert abs(estimate["fish"] - row["fish"]) <= max(2, 0.05 * row["fish"])
        assert estimate["level"] == (
            "site_day" if row["day"] else "site" if row["site_code"] else "all"
        )


def test_estimates_above_sketch_capacity_ignore_duplicates_and_order(spark):
    tags_df = spark.range(60_000).selectExpr(
        "format_string('3A7.%X', id) AS tag", "id % 2 AS half"
    )
    deliveries = [make_delivery(0, TAGS, 0, site=f"S0{i}", antenna=i) for i in range(2)]
    detections_df = tags_df.join(
        make_readings_df(spark, *deliveries).drop("tag"), F.expr("half = antenna")
    )
    baseline, with_duplicates = (
        collect_values(
            fish.estimate_distinct_fish(fish.tag_sketches(df)),
            "level",
            "site_code",
            "fish",
        )
        for df in (detections_df, detections_df.union(detections_df).repartition(5))
    )
    assert baseline == with_duplicates and baseline[0][2] == pytest.approx(
        60_000, rel=0.03
    )


def test_approx_quantiles_are_within_rank_tolerance(tables):
    groups = tables.sql(sql.SORTED_SENSOR_VALUES_SQL)
    estimates = tables.run(queries.approx_sensor_quantiles)
    values_by_group = {
        (group["site_code"], group["measure"]): group["sorted"] for group in groups
    }
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        sorted_values = values_by_group[row["site_code"], row["measure"]]
        assert row["n"] == len(sorted_values)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted_values, 1)
                if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * row["n"]) for rank in ranks)
                <= 0.01 * row["n"] + 1
            )


def test_skipped_requests_are_listed_with_their_reason(spark, out):
    records = [{"tag": "1.2", "detected_at": "2025-06-01T12:00:00Z"}]
    pages_df = make_pages_df(
        spark,
        page("station_tags", records, tenant="S01", url="retried"),
        page("station_tags", None, tenant="S01", url="retried", http_status=403),
        page("station_tags", None, tenant="S16", http_status=403),
        page("station_tags", {"not": "a list"}, tenant="S02"),
    )
    release = load_site_responses(pages_df, out)
    assert collect_values(release["records"]) == [
        ("S01", None, "1.2", NOON, "1.000000000002")
    ]
    reasons = collect_values(release["skipped_requests"], "site_code", "reason")
    assert reasons == [("S02", "unreadable"), ("S16", "forbidden")]


def delete_last_commits(output_dir):
    """Simulate a crash just before the commit, so that each query replays its last micro-batch."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, open_columns",
    [
        (streams.upsert_voltages, []),
        (streams.append_water_readings, ["arrival_id", "fetched_at"]),
        (streams.archive_deliveries, ["reader"]),
        (streams.count_hourly_detections, []),
        (streams.track_tags, []),
    ],
)
def test_incremental_stream_with_replay_matches_single_batch(
    spark, out, job, open_columns
):
    rng = random.Random(5)
    deliveries = [
        make_delivery(
            arrival_id,
            rng.choice(FEEDS),
            rng.choice([None, -200_000, 0, 0.5, 1, 24]),
            run=rng.randrange(3),
            site=rng.choice(["S01", "S02"]),
            tag=rng.choice(["3E0.00000A11CE", "3e0.a11ce", "1.1", "1.2", "bad", None]),
        )
        for arrival_id in range(150)
    ]

    def run_job(output_name):
        stream_df = stream_table(spark, f"{out}/landing", "station_readings")
        return job(stream_df, StreamJob(f"{out}/{output_name}")).drop(*open_columns)

    for batch in (deliveries[70:], deliveries[:90]):
        batch_df = make_readings_df(spark, *batch).coalesce(1)
        batch_df.write.parquet(f"{out}/landing/station_readings.parquet", mode="append")
        run_job("split")
    delete_last_commits(f"{out}/split")
    incremental_df = run_job("split")
    assert not incremental_df.isEmpty()
    assert_same_rows(incremental_df, run_job("whole"))


def test_each_landing_report_is_converted_exactly_once(spark, out):
    report = "Run\n\nSettings\n\nCalls\nAssays\n,,G1\nS1,F1,A:G"
    batches = [
        {"plates/a.csv": report, "plates/cut.csv": "Run"},
        {"plates/b.csv": report},
    ]
    for batch in batches:
        make_files_df(spark, batch).write.parquet(
            f"{out}/stored_files.parquet", mode="append"
        )
        convert_landing_reports(
            stream_table(spark, out, "stored_files"), StreamJob(out)
        )
    delete_last_commits(out)
    calls_df = convert_landing_reports(
        stream_table(spark, out, "stored_files"), StreamJob(out)
    )
    assert_same_rows(
        calls_df, parse_plate_calls(make_files_df(spark, batches[0] | batches[1]))
    )
    assert collect_values(spark.read.parquet(f"{out}/rejected_reports"), "path") == [
        "plates/cut.csv"
    ]


def data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def run_stream_batch(spark, out, job, *deliveries):
    make_readings_df(spark, *deliveries).write.parquet(
        f"{out}/in/station_readings.parquet", mode="append"
    )
    return job(
        stream_table(spark, f"{out}/in", "station_readings"), StreamJob(f"{out}/job")
    )


@pytest.mark.parametrize(
    "job, feed",
    [
        (streams.track_tags, TAGS),
        (streams.count_hourly_detections, TAGS),
        (streams.upsert_voltages, VOLTAGE),
    ],
)
def test_small_batch_of_new_records_does_not_rewrite_files(spark, out, job, feed):
    run_stream_batch(
        spark,
        out,
        job,
        *(make_delivery(n, feed, n / 10, tag=f"1.{n}") for n in range(50)),
    )
    files_before = data_files(f"{out}/job")
    run_stream_batch(spark, out, job, make_delivery(99, feed, 9, tag="1.7"))
    assert files_before < data_files(f"{out}/job")


def test_tags_table_is_compacted_after_doubling_in_size(spark, out):
    row_counts = []
    for hour in range(3):
        tags_df = run_stream_batch(
            spark, out, streams.track_tags, make_delivery(hour, TAGS, hour, tag="1.1")
        )
        row_counts.append(spark.read.parquet(f"{out}/job/tags_seen").count())
    assert row_counts == [1, 2, 1]
    assert collect_values(tags_df, "first_seen", "last_seen") == [
        (NOON, NOON + timedelta(hours=2))
    ]
