"""Tests for genotype sheets, plate reports and downstream analyses. All genotypes are synthetic."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from fieldlake.jobs.genetics import plates, queries, resampling, sheets
from fieldlake.jobs.genetics.assignment import assign_populations, score_samples
from fieldlake.jobs.genetics.components import compute_principal_components
from fieldlake.jobs.genetics.resampling import find_resampled_pairs
from fieldlake.sinks.releases import open_release
from fieldlake.streaming.queries import stream_plate_reports
from tests.plain import genetics as plain
from tests.support import (
    assert_same_rows,
    make_files_df,
    make_df,
    collect_rows,
    collect_values,
)

ID_HEADER = "Fluidigm#\tGenlabID\tGuid\tPopID\tVassdrags#"
SAMPLES_SCHEMA = """path string, row_number bigint, pop_id string,
             genotypes array<struct<gene: string, allele1: int, allele2: int>>"""


def group_by_keys(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, key)), group_rows) for key, group_rows in groups.items()]


def report(*lines):
    return "Run\n\nSettings\n\nCalls\nAssays\n,,G1,G2\n" + "\n".join(lines)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.sheet_header_repair, plain.headers),
        (queries.genotype_sheet_long, plain.long_rows),
        (queries.plate_report_convert, plain.plate_rows),
    ],
)
def test_query_matches_reference_implementation(tables, query, expected):
    tables.check(query, expected(tables))


def test_wide_table_matches_pivoted_long_table(tables):
    long_rows = plain.long_rows(tables)
    columns = sorted({f"{row['gene']}_Allele{n}" for row in long_rows for n in (1, 2)})
    expected = []
    for sample_key, rows in group_by_keys(
        long_rows, "path", "row_number", *plain.ID_HEADERS
    ):
        values = {
            f"{row['gene']}_Allele{n}": row[f"allele{n}"]
            for row in rows
            for n in (1, 2)
        }
        expected.append(
            sample_key
            | {
                "allele_columns": columns,
                "allele_values": list(map(values.get, columns)),
            }
        )
    tables.check(queries.genotype_sheet_wide, expected)


def test_allele_frequencies(tables):
    expected = []
    for group_key, rows in group_by_keys(plain.long_rows(tables), "pop_id", "gene"):
        calls = list(
            filter(
                None,
                (plain.call_genotype(row["allele1"], row["allele2"]) for row in rows),
            )
        )
        allele_counts = Counter(allele for call in calls for allele in call)
        denominator = max(len(calls), 1)
        metrics = {
            f"freq_{base.lower()}": allele_counts[code] / (2 * denominator)
            for base, code in plain.BASE_CODES.items()
        }
        metrics |= {
            "observed_het": sum(allele1 != allele2 for allele1, allele2 in calls)
            / denominator,
            "expected_het": 1 - sum(freq**2 for freq in metrics.values()),
        }
        counts = {
            "samples": len(rows),
            "calls": len(calls),
            "call_rate": len(calls) / len(rows),
        }
        expected.append(
            group_key | counts | (metrics if calls else dict.fromkeys(metrics))
        )
    tables.check(queries.allele_frequencies, expected)


def test_concordance(tables):
    sheet_calls = defaultdict(set)
    for row in plain.long_rows(tables):
        if call := plain.call_genotype(row["allele1"], row["allele2"]):
            sheet_calls[row["fish_id"], row["gene"]].add(call)
    expected = []
    for line_key, rows in group_by_keys(
        plain.plate_rows(tables), "path", "line_no", "genlab_id"
    ):
        calls = [
            (call, sheet_calls[row["genlab_id"], row["gene"]])
            for row in rows
            if (call := plain.call_genotype(row["alle1"], row["alle2"]))
        ]
        matches = [call in known_calls for call, known_calls in calls if known_calls]
        counts = {
            "calls": len(calls),
            "compared": len(matches),
            "discordant": matches.count(False),
        }
        expected.append(
            line_key
            | counts
            | {"concordance": sum(matches) / len(matches) if matches else None}
        )
    tables.check(queries.plate_sheet_concordance, expected)


def test_stream_plate_reports_aggregates_counts_per_file(tables):
    expected = []
    for file_key, rows in group_by_keys(plain.plate_rows(tables), "path"):
        calls = [(row["alle1"], row["alle2"]) for row in rows]
        counts = {
            "samples": len({row["line_no"] for row in rows}),
            "genes": len({row["column_no"] for row in rows}),
            "total_calls": len(calls),
            "no_calls": calls.count((0, 0)),
            "unreadable_calls": sum(None in call for call in calls),
        }
        expected.append(file_key | counts)
    tables.check(stream_plate_reports, expected)


def test_finds_all_resampled_pairs(tables):
    genotypes = plain.calls_by_fish(plain.long_rows(tables))
    tables.check(queries.resampled_fish_pairs, plain.resampled_pairs(genotypes))


def make_borderline_pairs(spark, panels):
    """Return the actual and expected resampled pairs for samples near the match thresholds.

    Each generated pair shares exactly 40 genes and has two or three mismatches. The input also
    includes three identical samples.
    """
    rng, genotypes = random.Random(3), {}
    for i in range(120):
        genes = rng.sample(panels[i % len(panels)], 48)
        calls = {gene: rng.choice([(1, 1), (1, 3), (1, 3), (3, 3)]) for gene in genes}
        offset = rng.randrange(9)
        mismatches = dict.fromkeys(genes[20 : 22 + (i % 4 == 0)], (2, 4))
        genotypes["a", i] = {gene: calls[gene] for gene in genes[offset:]}
        genotypes["b", i] = {
            gene: calls[gene] for gene in genes[: 40 + offset]
        } | mismatches
    genotypes |= {("c", replicate): genotypes["a", 1] for replicate in range(2)}
    genotypes = dict(sorted(genotypes.items()))
    rows = [
        (*key, None, [(gene, *reversed(call)) for gene, call in genotypes[key].items()])
        for key in genotypes
    ]
    return collect_rows(
        find_resampled_pairs(make_df(spark, SAMPLES_SCHEMA, rows))
    ), list(plain.resampled_pairs(genotypes))


def test_finds_all_borderline_pairs_in_single_panel(spark):
    assert_same_rows(*make_borderline_pairs(spark, [[f"g{n}" for n in range(48)]]))


def test_pair_matching_has_high_recall_with_multiple_panels(spark):
    panels = [[f"g{n}" for n in range(start, start + 48)] for start in (0, 30, 100)]
    actual, expected = make_borderline_pairs(spark, panels)
    assert all(pair in expected for pair in actual) and len(actual) >= 0.95 * len(
        expected
    )


@pytest.mark.parametrize("failing_share", [0.02, 0.15])
def test_pair_matching_prunes_candidates_across_large_panels(
    spark, monkeypatch, failing_share
):
    rng = random.Random(7)
    candidate_counts = []
    original_candidates = resampling._candidates

    def spy_on_candidates(*args):
        pairs_df = original_candidates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    rows = []
    for i in range(400):
        calls = [
            (f"g{gene}", rng.choice([1, 3]), rng.choice([1, 3])) for gene in range(128)
        ]
        for replicate, start in enumerate([0, 32] if i % 4 == 0 else [32 * (i % 2)]):
            sample_calls = [
                call
                for call in calls[start : start + 96]
                if rng.random() > failing_share
            ]
            rows.append(("sheet", 2 * i + replicate, None, sample_calls))
    genotypes = {
        row[:2]: {gene: tuple(sorted(alleles)) for gene, *alleles in row[3]}
        for row in rows
    }
    expected = list(plain.resampled_pairs(genotypes))
    monkeypatch.setattr(resampling, "_candidates", spy_on_candidates)
    actual = collect_rows(find_resampled_pairs(make_df(spark, SAMPLES_SCHEMA, rows)))
    assert (
        all(pair in expected for pair in actual)
        and len(actual) >= 0.95 * len(expected) > 80
    )
    assert sum(candidate_counts) < len(rows)


@pytest.mark.parametrize("count", [250, 2000])
def test_finds_all_pairs_despite_missing_calls(spark, count):
    rng, rows = random.Random(11), []
    for i in range(count):
        calls = [
            (f"g{gene}", rng.choice([1, 3]), rng.choice([1, 3])) for gene in range(96)
        ]
        for replicate in range(2):
            no_call_rate = rng.choice([0.02, 0.15, 0.15, 0.3, 0.5])
            sample_calls = [call for call in calls if rng.random() > no_call_rate]
            error_index = rng.randrange(len(sample_calls))
            sample_calls[error_index] = (sample_calls[error_index][0], 2, 4)
            rows.append(("sheet", 2 * i + replicate, None, sample_calls))
    genotypes = {
        row[:2]: {gene: tuple(sorted(alleles)) for gene, *alleles in row[3]}
        for row in rows
    }
    expected = list(plain.resampled_pairs(genotypes))
    actual = collect_rows(find_resampled_pairs(make_df(spark, SAMPLES_SCHEMA, rows)))
    assert len(actual) == len(expected) > count / 2
    assert_same_rows(actual, expected)


def test_pair_matching_avoids_partition_skew_for_identical_samples(spark):
    num_replicates = 600
    calls = [(f"g{n}", 1, 3) for n in range(40)]
    samples_df = make_df(
        spark,
        SAMPLES_SCHEMA,
        [(f"sheet {n}", 1, None, calls) for n in range(num_replicates)],
    )
    pairs = collect_rows(
        find_resampled_pairs(samples_df).selectExpr("*", "spark_partition_id() AS task")
    )
    assert len(pairs) == len({(row["path_a"], row["path_b"]) for row in pairs})
    assert len(pairs) == num_replicates * (num_replicates - 1) // 2
    assert all(row["path_a"] < row["path_b"] for row in pairs)
    assert max(Counter(row["task"] for row in pairs).values()) < len(pairs) / 3


def test_population_assignment_meets_holdout_accuracy_threshold(tables):
    labels = {
        (row["path"], row["row_number"]): row["pop_id"]
        for row in plain.long_rows(tables)
    }
    train_labels = {
        key: pop for key, pop in labels.items() if pop is not None and key[1] % 5
    }
    predictions = tables.run(queries.population_assignment)
    assert len(predictions) == len(labels) - len(train_labels)
    assert {
        (row["path"], row["row_number"]): row["pop_id"] for row in predictions
    } | train_labels == labels
    assert {row["predicted_pop"] for row in predictions} <= set(train_labels.values())
    assert all(0 < row["probability"] <= 1 for row in predictions)
    is_correct = [
        row["predicted_pop"] == row["pop_id"]
        for row in predictions
        if row["pop_id"] is not None
    ]
    min_accuracy = (
        0.85 if len(train_labels) >= 3000 else 0.7 if len(train_labels) >= 300 else 0.2
    )
    assert np.mean(is_correct) >= min_accuracy


def test_saved_model_scores_new_samples(spark, out):
    rows = [
        ("s", n, "north" if n % 2 else "south", [("g", 1 + n % 2, 1 + n % 2)])
        for n in range(1, 12)
    ]
    assert (
        assign_populations(make_df(spark, SAMPLES_SCHEMA, rows), out).held_out_accuracy
        == 1
    )
    new_rows = [
        ("t", 1, "north", [("g", 1, -7), ("new", 2, 2)]),
        ("t", 2, None, [("g", None, 9)]),
    ]
    scored_df = score_samples(
        make_df(spark, SAMPLES_SCHEMA, new_rows), open_release(spark, out)["model"]
    )
    (_, pop_from_allele, _), (_, pop_from_prior, probability) = collect_values(
        scored_df, "row_number", "predicted_pop", "probability"
    )
    assert (pop_from_allele, pop_from_prior, probability) == (
        "south",
        "north",
        pytest.approx(5 / 9, abs=1e-5),
    )


def test_pca_matches_numpy_svd(tables):
    genotypes = plain.calls_by_fish(plain.long_rows(tables))
    columns = []
    for gene in {gene for calls in genotypes.values() for gene in calls}:
        ref_allele = min(
            calls[gene][0] for calls in genotypes.values() if gene in calls
        )
        dosages = [
            calls[gene].count(ref_allele) if gene in calls else np.nan
            for calls in genotypes.values()
        ]
        columns.append(np.nan_to_num(dosages - np.nanmean(dosages)))
    left_vectors, singular_values, _ = np.linalg.svd(
        np.array(columns).T, full_matrices=False
    )
    actual = tables.run(queries.genotype_principal_components)
    actual.sort(key=lambda row: (row["path"], row["row_number"]))
    assert [(row["path"], row["row_number"]) for row in actual] == list(genotypes)
    for axis in range(2):
        scores = [row[f"pc{axis + 1}"] for row in actual]
        expected = left_vectors[:, axis] * singular_values[axis]
        assert np.allclose(scores, expected * np.sign(expected @ scores), atol=1e-6)


@pytest.mark.parametrize(
    "alleles, scores", [([(0, 0)], [0.0]), ([(1, 1), (2, 2)], [1.0, -1.0])]
)
def test_pca_zero_fills_components_with_too_few_genes(spark, alleles, scores):
    rows = [("s", i, None, [("g", *pair)]) for i, pair in enumerate(alleles)]
    result_df = compute_principal_components(make_df(spark, SAMPLES_SCHEMA, rows))
    assert collect_values(result_df, "row_number", "pc1", "pc2") == [
        (i, score, 0.0) for i, score in enumerate(scores)
    ]


def test_pca_scales_to_five_thousand_genes(spark):
    dosages = np.random.default_rng(1).integers(0, 3, (100, 5000))
    dosages_df = make_df(
        spark, "row_number bigint, copies array<int>", enumerate(dosages.tolist())
    )
    call_expr = "named_struct('gene', string(at), 'allele1', 2 - int(n > 0), 'allele2', 2 - int(n > 1))"
    samples_df = dosages_df.selectExpr(
        "*",
        "'s' AS path",
        "'p' AS pop_id",
        f"transform(copies, (n, at) -> {call_expr}) AS genotypes",
    )
    scores = np.array(
        collect_values(compute_principal_components(samples_df), "pc1", "pc2")
    )
    singular_values = np.linalg.svd(dosages - dosages.mean(axis=0), compute_uv=False)
    assert np.allclose(scores.mean(axis=0), 0)
    assert np.allclose(
        scores.T @ scores, np.diag(singular_values[:2] ** 2), rtol=0.001, atol=1e-6
    )


def test_fills_blank_headers(spark):
    files_df = make_files_df(
        spark, {"s": "\ta\t\t\tskipped\t\tg\t\tlast\r\n", "empty": ""}
    )
    headers = collect_values(
        sheets.build_header_table(sheets.read_sheets(files_df)), "position", "name"
    )
    assert " ".join(name for _, name in headers) == (
        "last_Allele2 a a_Allele2 skip_1 skipped skip_2 g_Allele1 g_Allele2 last_Allele1"
    )


def test_normalize_sheets_handles_title_rows_malformed_cells_and_mixed_panels(
    spark, out
):
    contents = {
        "a": f"Title\n{ID_HEADER}\tskip me\tx.1\t\tY\t\n\n1\tF\t\t\t\tnote\t\tG\t 7 \tN\tsurplus\n",
        "b": f"Title\n{ID_HEADER}\tskipped\ty\t\tx.1\t\n2\tF\t\t\t\t\ta\t2147483648\n",
        "repeats": f"Title\n{ID_HEADER}\tGuid\n",
        "lacks": "Title\nGuid\tGenlabID\tPopID\tFluidigm#\n",
        "short": "Title",
    }
    release = sheets.normalize_sheets(make_files_df(spark, contents), out, 2, 7)
    assert collect_values(
        release["long"], "path", "row_number", "gene", "allele1", "allele2"
    ) == [
        ("a", 2, "Y", 7, 0),
        ("a", 2, "x.1", 3, 3),
        ("b", 1, "y", None, None),
    ]
    assert release["wide"].columns[7::2] == ["Y_Allele1", "x.1_Allele1", "y_Allele1_2"]
    assert_same_rows(
        sheets.wide_table(sheets.samples_from_long(release["long"])), release["wide"]
    )
    assert collect_values(release["rejected_sheets"]) == [
        ("lacks", "no column Vassdrags#"),
        ("repeats", "repeated column name"),
        ("short", "no header"),
    ]


def test_reprocessing_report_replaces_only_its_rows(spark, out):
    initial_reports = {
        "a": report("S1,F1,A:G,NO CALL", "S2,NTC,A:A"),
        "b": report("S1,F2,T,7:x,G:G"),
        "c": report("S1,F3,A:A"),
    }
    plates.convert_reports(make_files_df(spark, initial_reports), out, buckets=1)
    updates_df = make_files_df(
        spark, {"a": report(",F1,,C:C").replace("\n", "\r\n"), "c": "Run\n\nSet"}
    )
    table = plates.convert_reports(updates_df, out, buckets=1)
    assert collect_values(
        table.read(), "path", "position", "gene", "alle1", "alle2"
    ) == [
        ("a", None, "G2", 2, 2),
        ("b", "S1", "G1", 4, None),
        ("b", "S1", "G2", 7, None),
    ]
    assert collect_values(open_release(spark, out)["rejected_reports"], "path") == ["c"]


def test_appends_new_reports_and_preserves_initial_bucket_count(spark, out):
    def convert(paths, call, buckets):
        files_df = make_files_df(spark, dict.fromkeys(paths, report(f"S1,F1,{call}")))
        return plates.convert_reports(files_df, out, buckets)

    convert("abc", "A:A", buckets=1)
    initial_files = set(Path(out, "calls").rglob("*.parquet"))
    convert("d", "C:C", buckets=1)
    assert initial_files < set(Path(out, "calls").rglob("*.parquet"))
    table = convert("abc", "G:G", buckets=50)
    assert collect_values(table.read(), "path", "alle1") == [
        ("a", 3),
        ("b", 3),
        ("c", 3),
        ("d", 2),
    ]
