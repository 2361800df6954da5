"""Test operators against brute-force results on seeded random data, with ~50% skew on one key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldlake.operators import chains, graphs, ordered, timelines
from fieldlake.operators.boxes import count_points_in_boxes
from fieldlake.operators.columns import deduplicate_names
from fieldlake.operators.json_structure import infer_merged_schema, path_statistics
from fieldlake.operators.keyed import (
    broadcast_if_small,
    keep_first,
    keep_last,
    skew_join,
)
from fieldlake.operators.lines import explode_and_repartition_lines
from fieldlake.operators.memberships import MEMBERS_PER_BLOCK, count_shared_groups
from fieldlake.operators.spelling import candidate_pairs, nearest_spellings
from fieldlake.session import materialize
from tests.plain.archives import edit_distance
from tests.support import (
    NOON,
    assert_same_rows,
    final_plan,
    make_df,
    collect_rows,
    collect_values,
)

BOXES_SCHEMA = "id int, xmin double, xmax double, ymin double, ymax double"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=["one span", "spans of two slices"])
def spans(request, monkeypatch):
    if request.param != "one span":
        monkeypatch.setattr(timelines, "_SPAN_BITS", 1)


def skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", "a", "b", "c"])


def random_timestamp(rng, minutes):
    return NOON + timedelta(minutes=5 * rng.randrange(minutes // 5))


def test_keep_first_and_keep_last_preserve_entire_row(spark):
    df = make_df(
        spark,
        "n int, key string, value string",
        [(1, "a", "x"), (2, "a", None), (3, None, "y")],
    )
    assert collect_values(keep_last(df, ["key"], ["n"])) == [
        (2, "a", None),
        (3, None, "y"),
    ]
    assert collect_values(keep_first(df, ["key"], ["n"])) == [
        (1, "a", "x"),
        (3, None, "y"),
    ]


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in final_plan(
        df.join(counts_df, "key").selectExpr("sum(id + count)")
    )
    assert "skew=true" in final_plan(
        skew_join(df, counts_df, ["key"]).selectExpr("sum(id + count)")
    )


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, settings, max_bytes, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = skew_join(
        spark.range(1000), broadcast_if_small(spark.range(100), max_bytes), ["id"]
    )
    assert (
        "BroadcastHashJoin" in final_plan(joined_df)
    ) == is_broadcast and joined_df.count() == 100


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_prefix_scans_match_window_functions(spark, rng, keys):
    data = [
        (rng.choice([None, "hot", "hot", "a"]), n, rng.choice([None, *range(9)]))
        for n in range(300)
    ]
    df = make_df(spark, "key string, n int, value int", data)
    order = [F.desc("n")]
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    for actual_df, expected_col in [
        (ordered.number_rows(df, keys, order, "x"), F.row_number().over(window)),
        (
            ordered.max_before(df, keys, order, F.col("value"), "x"),
            F.max("value").over(preceding),
        ),
        (
            ordered.sum_before(df, keys, order, F.col("value"), "x"),
            F.zeroifnull(F.sum("value").over(preceding)),
        ),
    ]:
        assert_same_rows(actual_df, df.withColumn("x", expected_col))


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    df = spark.range(20_000).selectExpr("id", "id % 2 AS key")
    numbered_df = ordered.number_rows(df, ["key"], ["id"], "number")
    rows_before = sorted(numbered_df.collect())
    # Simulate losing the only executor by removing its map outputs, as the scheduler would.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(numbered_df.collect())
        == rows_before
        == [(n, n % 2, n // 2 + 1) for n in range(20_000)]
    )


def test_exact_median(spark, rng):
    groups = {
        size: [float(rng.randrange(12)) for _ in range(size)]
        for size in [*range(1, 30), 500]
    }
    df = make_df(
        spark,
        "key int, value double",
        [(k, v) for k in groups for v in [*groups[k], None]],
    )
    medians_df = ordered.exact_median(df, ["key"], "value", "median")
    assert collect_values(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


@pytest.mark.parametrize("tasks", ["8", "300"])
def test_with_previous_matches_lag_across_time_slices(
    spark, settings, rng, spans, tasks
):
    settings({"spark.sql.shuffle.partitions": tasks})
    data = {
        (skewed_key(rng), random_timestamp(rng, 3000), rng.randrange(2))
        for _ in range(300)
    }
    events_df = make_df(spark, "key string, time timestamp, value int", data)
    lag_col = F.lag(F.struct("time", "value")).over(
        Window.partitionBy("key").orderBy("time", "value")
    )
    assert_same_rows(
        timelines.with_previous(events_df, "key", "time", ["value"]).withColumn(
            "previous", F.to_json("previous")
        ),
        events_df.withColumn("previous", F.to_json(lag_col)),
    )


@pytest.mark.parametrize("slice_seconds", [600, 3600])
def test_sessionizes_visits_across_time_slices(spark, rng, spans, slice_seconds):
    data = sorted(
        {
            (skewed_key(rng), random_timestamp(rng, 3000), rng.choice("xxxxxxy"))
            for _ in range(500)
        }
    )
    visits = defaultdict(list)
    for key, time, place in data:
        previous = visits[key][-1][-1] if visits[key] else None
        if (
            not previous
            or previous[1] != place
            or time - previous[0] > timedelta(minutes=30)
        ):
            visits[key].append([])
        visits[key][-1].append((time, place))
    events_df = make_df(spark, "key string, time timestamp, place string", data)
    visits_df = timelines.condense_visits(
        events_df, "key", "time", "place", 1800, slice_seconds
    )
    assert collect_values(visits_df) == [
        (key, number, visit[0][1], visit[0][0], visit[-1][0], len(visit))
        for key in visits
        for number, visit in enumerate(visits[key], 1)
    ]


@pytest.mark.parametrize("slice_seconds", [600, 7200])
def test_as_of_join_across_time_slices(spark, rng, spans, slice_seconds):
    events = [(skewed_key(rng), random_timestamp(rng, 3000)) for _ in range(400)]
    readings = {
        (skewed_key(rng), random_timestamp(rng, 3000)): rng.choice([None, n])
        for n in range(80)
    }

    def get_latest_reading(key, time):
        times = [
            t
            for k, t in readings
            if k == key and timedelta() <= time - t <= timedelta(minutes=90)
        ]
        return (max(times), readings[key, max(times)]) if times else (None, None)

    joined_df = timelines.as_of_join(
        make_df(spark, "key string, time timestamp", events),
        make_df(
            spark,
            "key string, read_at timestamp, value int",
            [(*k, v) for k, v in readings.items()],
        ),
        "key",
        "time",
        "read_at",
        5400,
        slice_seconds,
    )
    assert Counter(collect_values(joined_df)) == Counter(
        (*event, *get_latest_reading(*event)) for event in events
    )


@pytest.fixture
def successors(rng):
    """Map nodes to successors: a 70-edge chain, a star, a self-loop and random edges.

    The random edges include cycles, terminal nodes and dangling references.
    """
    edges = {
        node: rng.choice([None, 999, *rng.sample(range(80), 12)]) for node in range(80)
    }
    edges |= {node: node + 1 for node in range(100, 170)} | {170: None, 200: 200}
    return edges | dict.fromkeys(range(300, 400), 130)


def walk_chain(successors, node):
    path = []
    while node in successors and node not in path:
        path.append(node)
        node = successors[node]
    return path, node


def test_resolve_chain_paths(spark, successors):
    edges_df = make_df(spark, "node int, next int", successors.items())
    labeled_df = edges_df.withColumn("tenth", F.expr("if(node % 10 = 0, node, NULL)"))
    expected = []
    for node in successors:
        path, end = walk_chain(successors, node)
        outcome = "ended" if end is None else "cycle" if end in path else "dangling"
        first_label = next((step for step in path if step % 10 == 0), None)
        expected.append(
            {"node": node, "path": path, "outcome": outcome, "tenth": first_label}
        )
    assert_same_rows(chains.resolve_chain_paths(labeled_df, ["tenth"]), expected)


def test_pointer_doubling_skips_leaf_nodes(spark, settings, shuffled):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = spark.range(2000).selectExpr(
        "id AS node", "if(id > 0, least(id - 1, 9), NULL) AS next"
    )
    paths_df = materialize(chains.resolve_chain_paths(edges_df))
    assert collect_values(paths_df.where("node = 1999"), "path") == [
        [1999, *range(9, -1, -1)]
    ]
    assert paths_df.count() == 2000
    assert shuffled() < 3 * 2000


def test_resolve_chain_ends(spark, successors):
    edges = {node: target for node, target in successors.items() if target is not None}
    expected = []
    for node in sorted(edges):
        path, end = walk_chain(edges, node)
        expected.append((node, None, None) if end in path else (node, end, len(path)))
    assert (
        collect_values(
            chains.resolve_chain_ends(
                make_df(spark, "node int, next int", edges.items())
            )
        )
        == expected
    )


def test_find_reachable_nodes(spark, successors):
    start_nodes = {3, 40, 101, 200}
    rows = [(node, target, node in start_nodes) for node, target in successors.items()]
    reachable_df = chains.find_reachable_nodes(
        make_df(spark, "node int, next int, start boolean", rows)
    )
    assert collect_values(reachable_df, "node") == sorted(
        {n for s in start_nodes for n in walk_chain(successors, s)[0]}
    )


def bfs_distances(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    for start in list(neighbours):
        seen, frontier, hops = {start}, {start}, 0
        while frontier := {n for node in frontier for n in neighbours[node]} - seen:
            seen |= frontier
            hops += 1
            yield from ((start, node, hops) for node in frontier)


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components(spark, settings, rng, successors, batch_size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    node_ids = [f"n{number:03d}" for number in rng.sample(range(1000), 1000)]
    edges = [(node_ids[a], node_ids[b]) for a, b in successors.items() if b is not None]
    component_ids = {}
    for node, target, _ in bfs_distances(edges + [(b, a) for a, b in edges]):
        component_ids[node] = min(component_ids.get(node, node), target)
    components_df = graphs.connected_components(
        make_df(spark, "source string, target string", edges)
    )
    assert collect_values(components_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_transitive_closure(spark, rng):
    edges = [(n, n + 1) for n in range(40)] + [
        (rng.randrange(30, 70), rng.randrange(30, 70)) for _ in range(60)
    ]
    closure_df = graphs.transitive_closure(
        make_df(spark, "source int, target int", [*edges, (1, None)])
    )
    assert collect_values(closure_df) == sorted(bfs_distances(edges))


def test_transitive_closure_of_dense_graph_with_long_chain(spark, rng):
    edges = [(node, rng.randrange(150)) for node in range(150) for _ in range(3)]
    edges += [(node, node + 1) for node in range(149, 175)]
    closure_df = graphs.transitive_closure(
        make_df(spark, "source int, target int", edges)
    )
    assert collect_values(closure_df) == sorted(bfs_distances(edges))


@pytest.mark.parametrize("box_count", [1, 4, 150])
def test_points_in_boxes(spark, rng, box_count):
    def random_coord():
        return rng.randrange(-10, 10) / 2

    points = [(random_coord(), random_coord()) for _ in range(300)] + [
        (-0.0, -0.0)
    ] * 200
    boxes = [
        (
            n,
            *sorted([random_coord(), random_coord()]),
            *sorted([random_coord(), random_coord()]),
        )
        for n in range(box_count)
    ]
    counts_df = count_points_in_boxes(
        make_df(
            spark, "id int, xmin double, xmax double, ymin double, ymax double", boxes
        ),
        make_df(spark, "x double, y double", points),
        "id",
    )
    assert collect_values(counts_df) == [
        (n, sum(xmin <= x <= xmax and ymin <= y <= ymax for x, y in points))
        for n, xmin, xmax, ymin, ymax in boxes
    ]


def assert_box_counts(spark, rng, point_count, box_count, *options):
    """Assert that counts match brute force for random boxes and points, with 50% skew on one x."""

    def random_bounds():
        return sorted(float(rng.randrange(500)) for _ in range(2))

    points = [
        (rng.choice([250.0, random_bounds()[0]]), n / point_count * 500)
        for n in range(point_count)
    ]
    boxes = [(n, *random_bounds(), *random_bounds()) for n in range(box_count)] + [
        (box_count, 250.0, 250.0, *random_bounds())
    ]
    counts_df = count_points_in_boxes(
        make_df(spark, BOXES_SCHEMA, boxes),
        make_df(spark, "x double, y double", points),
        "id",
        *options,
    )
    assert collect_values(materialize(counts_df)) == [
        (n, sum(xmin <= x <= xmax and ymin <= y <= ymax for x, y in points))
        for n, xmin, xmax, ymin, ymax in boxes
    ]


@pytest.mark.parametrize("strips_per_block", [3, 128])
def test_points_in_boxes_across_multiple_blocks(spark, rng, strips_per_block):
    assert_box_counts(spark, rng, 1000, 150, strips_per_block)


def test_narrow_bands_are_not_shuffled(spark, rng, shuffled):
    assert_box_counts(spark, rng, 2000, 500)
    assert shuffled() < 5 * (2000 + 2 * 500)


def test_shuffle_is_bounded_for_few_boxes_and_many_points(spark, rng, shuffled):
    assert_box_counts(spark, rng, 8000, 2, 2)
    assert shuffled() < 7 * 8000


def test_points_in_boxes_edge_cases(spark):
    infinite_bounds = [float("-inf"), float("inf")] * 2
    boxes = [
        (None, *infinite_bounds),
        *[(1, 0.0, 1.0, 0.0, 1.0)] * 2,
        (2, 5.0, 6.0, 5.0, 6.0),
    ]
    points = [
        (-0.0, 1.0),
        (1.0, 1.0),
        (1.0, 1.0),
        (None, 0.5),
        (0.5, None),
        (0.5, float("nan")),
    ]
    boxes_df = make_df(spark, BOXES_SCHEMA, boxes)
    points_df = make_df(spark, "x double, y double", points)
    assert collect_values(count_points_in_boxes(boxes_df, points_df, "id")) == [
        (None, 3),
        (1, 6),
        (2, 0),
    ]
    assert collect_values(
        count_points_in_boxes(boxes_df, points_df.limit(0), "id"), "points"
    ) == [0, 0, 0]
    assert count_points_in_boxes(boxes_df.limit(0), points_df, "id").isEmpty()
    assert count_points_in_boxes(
        boxes_df.where("id > 9"), points_df.where("x > 9"), "id"
    ).isEmpty()


def test_count_shared_groups_with_group_spanning_multiple_blocks(spark, rng):
    groups = [range(2 * MEMBERS_PER_BLOCK + 1), [5], [1, 2, 3], [1, 2, 3]]
    groups += [sorted(rng.sample(range(300), 4)) for _ in range(50)]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    expected = Counter(pair for group in groups for pair in combinations(group, 2))
    counts_df = count_shared_groups(make_df(spark, "group int, member int", rows))
    assert collect_values(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_repartitioning_preserves_line_numbers(spark):
    file_lines = [str(number) for number in range(1, 2001)]
    rows = [("long", file_lines), ("empty", []), ("absent", None)]
    lines_df = explode_and_repartition_lines(
        make_df(spark, "path string, lines array<string>", rows)
    )
    assert collect_values(lines_df, "line_no", "line") == list(enumerate(file_lines, 1))
    assert (
        max(collect_values(lines_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 700
    )


def test_nearest_spellings_match_brute_force(spark, rng):
    alphabet = "abc å\U0001f41f"

    def apply_random_edits(word):
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        return word

    entries = sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(1, 20))) for _ in range(150)}
    )
    words = sorted({apply_random_edits(entry) for entry in entries * 4})
    nearest = {
        word: min((edit_distance(word, entry), entry) for entry in entries)
        for word in words
    }
    matches_df = nearest_spellings(
        make_df(spark, "word string", zip(words)),
        make_df(spark, "entry string", zip(entries)),
    )
    assert collect_values(matches_df) == [
        (word, entry, d) for word, (d, entry) in nearest.items() if d <= 2
    ]


def test_candidate_pairs_are_pruned_within_large_genus(spark, rng):
    def random_epithet():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))

    genus = "pseudohieracium "
    epithets = sorted({random_epithet() for _ in range(1500)})
    edits = [
        lambda e: e[1:],
        lambda e: e[:3] + "xx" + e[3:],
        lambda e: "x" + e[1:7] + "x",
    ]
    misspellings = sorted(
        {edit(name) for name in epithets[::30] for edit in edits} | {random_epithet()}
    )
    words_df = make_df(spark, "word string", [(genus + name,) for name in misspellings])
    entries_df = make_df(spark, "entry string", [(genus + name,) for name in epithets])
    nearest = {
        word: min((edit_distance(word, e), e) for e in epithets)
        for word in misspellings
    }
    assert collect_values(nearest_spellings(words_df, entries_df)) == [
        (genus + word, genus + entry, d)
        for word, (d, entry) in nearest.items()
        if d <= 2
    ]
    assert (
        candidate_pairs(words_df, entries_df).count()
        < len(misspellings) * len(epithets) / 20
    )


def test_non_candidate_entries_are_shuffled_only_once(spark, rng, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_write_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    epithets = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(20_000)
    }
    names = [
        "salmo salar",
        *(f"pseudohieracium {epithet}" for epithet in sorted(epithets)),
    ]
    words_df = make_df(spark, "word string", [("salmo sallar",)])
    bytes_before = get_shuffle_write_bytes()
    matches_df = nearest_spellings(words_df, make_df(spark, "entry string", zip(names)))
    assert collect_values(matches_df) == [("salmo sallar", "salmo salar", 1)]
    assert 0 < get_shuffle_write_bytes() - bytes_before < 400 * len(names)


def test_short_words_have_full_recall_when_all_signatures_are_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("fieldlake.operators.spelling._CROWD", 0)
    words = [
        "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
    ]
    candidates_df = candidate_pairs(
        make_df(spark, "word string", zip(words)),
        make_df(spark, "entry string", zip(words)),
    )
    expected_pairs = {
        pair for pair in product(words, repeat=2) if edit_distance(*pair) <= 2
    }
    assert expected_pairs <= set(
        collect_values(candidates_df.distinct(), "word", "entry")
    )


def test_dense_dictionary_does_not_increase_shuffle_size(spark, rng):
    def get_shuffle_write_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    epithets = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(20_000)
    }
    names = [f"pseudohieracium {epithet}" for epithet in sorted(epithets)]
    words_df = make_df(spark, "word string", [(f"{name}?",) for name in names[::50]])
    bytes_before = get_shuffle_write_bytes()
    matches_df = nearest_spellings(words_df, make_df(spark, "entry string", zip(names)))
    assert collect_values(matches_df) == [(f"{name}?", name, 1) for name in names[::50]]
    assert 0 < get_shuffle_write_bytes() - bytes_before < 150 * len(names)


def test_large_genus_is_split_across_partitions_with_full_recall(
    spark, rng, monkeypatch
):
    monkeypatch.setattr("fieldlake.operators.spelling._CUTS_PER_TASK", 160)
    monkeypatch.setattr("fieldlake.operators.spelling._PAIRS_PER_BATCH", 7)
    genus = "pseudohieracium "
    misspellings, epithets = (
        sorted(
            {"".join(rng.choices("ab\0å", k=rng.randrange(3, 6))) for _ in range(size)}
        )
        for size in (60, 300)
    )
    words_df = make_df(
        spark, "word string", [(None,), *((genus + name,) for name in misspellings)]
    )
    entries_df = make_df(
        spark, "entry string", [(None,), *((genus + name,) for name in epithets)]
    )
    candidates = (
        candidate_pairs(words_df, entries_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected_pairs = (
        pair for pair in product(misspellings, epithets) if edit_distance(*pair) <= 2
    )
    assert {(genus + word, genus + entry) for word, entry in expected_pairs} <= {
        row[:2] for row in candidates
    }
    assert len({row.task for row in candidates}) > 8


def test_merged_schema_parses_all_keys(spark):
    json_strings = [
        '{"a": 1, "b": [{"c": true}], "m": 1}',
        '{"a": 2.5, "b": [{"rare.key": [[1]]}], "m": {"x": 1}}',
    ]
    documents_df = make_df(spark, "doc string", zip([*json_strings, "[1]", "{", None]))
    schema = infer_merged_schema(documents_df, "doc")
    assert schema.simpleString() == (
        "struct<a:double,b:array<struct<c:boolean,rare.key:array<array<bigint>>>>,m:string>"
    )
    parsed = collect_rows(documents_df.select(F.from_json("doc", schema).alias("doc")))[
        1
    ]["doc"]
    assert parsed == {"a": 2.5, "b": [{"c": None, "rare.key": [[1]]}], "m": '{"x":1}'}


def test_wide_document_does_not_truncate_merged_schema(spark):
    json_fields = ",".join(f'"k{number}": 1' for number in range(10_001))
    documents_df = make_df(
        spark, "doc string", [('{"a": {"b": true}}',), (f"{{{json_fields}}}",)]
    )
    schema = infer_merged_schema(documents_df, "doc")
    assert len(schema) == 10_002
    parsed_df = documents_df.select(F.from_json("doc", schema.json()).alias("doc"))
    assert collect_values(parsed_df, "doc.a.b", "doc.k10000") == [
        (None, 1),
        (True, None),
    ]


def test_path_statistics_handles_deeply_nested_json(spark):
    documents_df = make_df(
        spark, "doc string", [('{"a":' + "[" * 60 + "null" + "]" * 60 + "}",)]
    )
    deepest_path_stats = collect_values(path_statistics(documents_df, "doc"))[-1]
    assert deepest_path_stats == ("$.a" + "[]" * 60, "null", 1, 1, 1)


def test_deduplicates_column_names():
    names = deduplicate_names(["a", "A", "fid", "a_2", ""], ["FID"])
    assert names == ["a", "A_2", "fid_2", "a_2_2", "_2"]
