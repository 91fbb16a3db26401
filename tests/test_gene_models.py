"""Test Kruskal-Wallis results against NumPy and gene programs against the optimal low-rank fit."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from countscape.functions.distributions import chi_square_quantile, chi_square_sf
from countscape.operators import clinical, label_tests
from countscape.operators.matrix import CountMatrix
from countscape.queries import genes, layers_sql, models
from countscape.schemas import LABEL_COLUMNS
from countscape.sources.snapshot import Snapshot
from tests import brute_force
from tests.comparison import assert_rows_equal, run_sql


def compute_read_proportions(data_dir: str) -> tuple[list[str], list[str], np.ndarray]:
    """Return sample IDs and genes with positive summed counts, and per-sample read proportions."""
    sums = Counter()
    for row in brute_force.read_valid_count_rows(data_dir):
        sums[row["id"], row["gene_id"]] += row["counts"]
    sums = +sums
    ids, gene_ids = (sorted(set(column)) for column in zip(*sums))
    reads = np.array(
        [[sums[sample_id, gene] for gene in gene_ids] for sample_id in ids]
    )
    return ids, gene_ids, reads / reads.sum(axis=1, keepdims=True)


def kruskal_wallis(values: np.ndarray, groups: np.ndarray) -> float:
    n = len(values)
    centered_ranks = np.sign(values[:, None] - values).sum(axis=1) / 2
    ss_between = sum(
        centered_ranks[groups == g].sum() ** 2 / (groups == g).sum()
        for g in set(groups)
    )
    tie_term = sum(t**3 - t for t in Counter(values).values())
    return float(12 / (n * (n + 1)) * ss_between / (1 - tie_term / (n**3 - n)))


def compute_expected_test_results(data_dir: str) -> list[tuple]:
    ids, gene_ids, proportions = compute_read_proportions(data_dir)
    labels_by_family = defaultdict(lambda: defaultdict(set))
    for row in run_sql(layers_sql.GOLD_ROWS, data_dir).to_pylist():
        for column in LABEL_COLUMNS[1:]:
            is_known = (row[column] or "").strip(" ").lower() not in (
                "",
                "--",
                "not reported",
            )
            if is_known and row["id"] in ids:
                labels_by_family[row["project_id"], column][ids.index(row["id"])].add(
                    row[column]
                )
    expected = []
    for family, label_sets in labels_by_family.items():
        sample_labels = {
            idx: min(labels) for idx, labels in label_sets.items() if len(labels) == 1
        }
        groups, n_groups = np.array(list(sample_labels.values())), len(
            set(sample_labels.values())
        )
        gene_values = (
            zip(gene_ids, proportions[list(sample_labels)].T) if n_groups > 1 else []
        )
        scores = {
            gene: kruskal_wallis(values, groups)
            for gene, values in gene_values
            if np.ptp(values) > 0
        }
        p_values = chi_square_sf(list(scores.values()), n_groups - 1)
        scaled_p_values = (
            p_values * len(scores) / (p_values[:, None] >= p_values).sum(axis=1)
        )
        for (gene, score), p in zip(scores.items(), p_values.tolist()):
            q = float(scaled_p_values[p_values >= p].min())
            expected.append((*family, gene, len(groups), n_groups, score, p, q))
    return expected


@pytest.mark.parametrize(
    ("degrees", "value"), [(1, 3.841459), (4, 9.487729), (15, 24.995790)]
)
def test_chi_square_matches_five_percent_critical_values(degrees, value):
    assert chi_square_sf([0, value], degrees) == pytest.approx([1, 0.05], abs=1e-7)
    assert chi_square_quantile(0.95, degrees) == pytest.approx(value, abs=1e-6)


def test_chi_square_sf_preserves_precision_in_extreme_tail():
    assert chi_square_sf(1200, 2) / math.exp(-600) == pytest.approx(1)


def test_gene_label_tests_match_numpy_reference(spark, data):
    expected = compute_expected_test_results(data)
    assert expected
    assert_rows_equal(genes.gene_label_tests(spark, data), expected)


@pytest.mark.parametrize("patch_values", [2, 20])
def test_kruskal_wallis_is_independent_of_block_size(spark, odd_data, patch_values):
    snapshot = Snapshot(spark, odd_data)
    sources = snapshot.clinical, snapshot.file_metadata, snapshot.sample_sheet
    labels = clinical.sample_labels(*sources, LABEL_COLUMNS)
    matrix = CountMatrix.from_counts(snapshot.gene_counts)
    actual = label_tests.kruskal_wallis(matrix, labels, LABEL_COLUMNS[1:], patch_values)
    assert_rows_equal(actual, compute_expected_test_results(odd_data))


@pytest.mark.parametrize("snapshot", ["odd_data", "medium_data"])
def test_expression_programs_have_near_optimal_reconstruction_error(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    ids, gene_ids, proportions = compute_read_proportions(data_dir)
    rows = models.expression_programs(spark, data_dir).collect()
    weights = {(row.kind, row.name): row.weights for row in rows}
    assert len(rows) == len(ids) + len(gene_ids)
    sample_weights = np.array([weights["sample", sample_id] for sample_id in ids])
    programs = np.array([weights["gene", gene] for gene in gene_ids]).T
    assert min(sample_weights.min(), programs.min()) >= 0
    assert programs.sum(axis=1) == pytest.approx([1] * 10)

    log_cpm = np.log2(1 + 1e6 * proportions)
    optimal_error = np.square(np.linalg.svd(log_cpm, compute_uv=False)[10:]).sum()
    error = np.square(log_cpm - sample_weights @ programs).sum()
    assert error <= 1.05 * optimal_error + 1e-4 * np.square(log_cpm).sum()
    assert_rows_equal(models.expression_programs(spark, data_dir), rows)
