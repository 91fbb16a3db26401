"""Per-project Kruskal-Wallis tests for differential gene expression between label groups.

Ranking a gene requires its values from every sample in a project, so the matrix is repartitioned
into blocks in a single shuffle. Each block covers a range of genes (`stripe`), which is narrower
for larger projects. The largest projects are also split by value range (`band`). Each task ranks
its block for all labels at once and emits only rank sums. Zeros are never shuffled: ranking is
descending, so they tie for the remaining ranks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    isnotnull,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from countscape.functions.clinical_values import is_known
from countscape.functions.distributions import chi_square_sf
from countscape.functions.statistics import is_non_constant
from countscape.functions.vectors import (
    MAX_STRIP_ELEMENTS,
    to_ragged_list_array,
    iter_chunks,
    to_list_array,
    to_matrix,
)
from countscape.operators.joins import join_lookup
from countscape.operators.matrix import CountMatrix
from countscape.session import checkpoint

VALUES_PER_BLOCK = 262_144
MIN_P_VALUE = 1e-300

_TEST_KEYS = ["project_id", "column", "position"]
_RANK_SUMS_SCHEMA = """project_id string, column bigint, position bigint, band bigint, group bigint,
    n bigint, rank_sum double, ties double, largest_tie bigint"""


def kruskal_wallis(
    matrix: CountMatrix,
    labels: DataFrame,
    columns: Sequence[str],
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Test each gene's read fraction against each of the given label columns.

    `labels` is keyed by (id, project_id). A sample is included for a column only if it has exactly
    one known value. A test requires at least two groups and non-constant read fractions.
    `statistic` is the tie-corrected H, `p_value` is its chi-square tail probability, and `q_value`
    is the Benjamini-Hochberg adjusted p-value across genes within each project and column.
    """
    labeled = matrix.join(_hash_label_groups(labels, columns)).map_counts(
        _to_read_fractions, "shares array<double>"
    )
    samples = checkpoint(labeled.dropna(subset="shares"))
    group_sizes = checkpoint(
        samples.select("project_id", posexplode("groups").alias("column", "group"))
        .dropna()
        .groupBy("project_id", "column", "group")
        .agg(count("*").alias("size"))
    )
    window = Window.partitionBy("project_id", "column")
    group_sizes = group_sizes.withColumns(
        {
            "n_ids": F.sum("size").over(window),
            "n_groups": count("*").over(window).cast("int"),
        }
    ).filter("n_groups > 1")
    project_sizes = group_sizes.groupBy("project_id").agg(F.max("n_ids").alias("n_ids"))

    samples_with_sizes = join_lookup(samples, project_sizes, "project_id")
    blocks = _split_into_blocks(samples_with_sizes, len(matrix.genes), values_per_block)
    rank_sums = blocks.groupBy("project_id", "stripe", "band").applyInArrow(
        _compute_block_rank_sums, _RANK_SUMS_SCHEMA
    )
    groups = join_lookup(
        _merge_band_rank_sums(rank_sums), group_sizes, ["project_id", "column", "group"]
    )
    p_value = arrow_udf(_compute_p_values, "double")("statistic", "n_groups")
    tests = _compute_h_statistics(groups).withColumn("p_value", p_value)
    return matrix.name_genes(_with_q_values(tests)).select(
        "project_id",
        lit(list(columns))[col("column")].alias("column_name"),
        "gene_id",
        "n_ids",
        "n_groups",
        "statistic",
        "p_value",
        "q_value",
    )


def _hash_label_groups(labels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a `groups` array per id and project, with one label hash per column.

    An element is null unless the column has exactly one known value.
    """

    def hash_unique_value(name: str) -> Column:
        known_value = when(is_known(col(name)), col(name))
        return when(~is_non_constant(known_value), xxhash64(F.min(known_value)))

    groups = array(*map(hash_unique_value, columns)).alias("groups")
    return (
        labels.groupBy("id", "project_id")
        .agg(groups)
        .filter(exists("groups", isnotnull))
    )


def _to_read_fractions(counts: np.ndarray) -> list[pa.Array]:
    reads = np.maximum(counts, 0)
    totals = reads.sum(axis=1)
    return [to_list_array(reads / totals.clip(1)[:, None], where=totals > 0)]


def _split_into_blocks(
    samples: DataFrame, n_genes: int, values_per_block: int
) -> DataFrame:
    """Emit one row per sample and block with its positive read fractions and gene positions."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, n_genes, MAX_STRIP_ELEMENTS):
            dense = to_matrix(batch["shares"])
            rows, positions = np.nonzero(dense)
            fractions, n_ids = dense[rows, positions], batch["n_ids"].to_numpy()[rows]
            stripes = positions // np.maximum(1, values_per_block // n_ids)
            # Bucket by a piecewise linear logarithm. It is exact, so ties never span bands.
            mantissas, exponents = np.frexp(fractions)
            bands = np.floor(
                (exponents + 2 * mantissas) * (n_ids // values_per_block)
            ).astype(np.int64)
            order = np.lexsort((bands, stripes, rows))
            keys = np.stack([rows, stripes, bands])[:, order]
            starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
            lengths = np.diff(starts, append=len(order))
            parent_rows = batch.select(["project_id", "groups"]).take(keys[0, starts])
            lists = [
                to_ragged_list_array(values[order], lengths)
                for values in (positions, fractions)
            ]
            names = [*parent_rows.schema.names, "stripe", "band", "positions", "shares"]
            yield pa.record_batch(
                [*parent_rows.columns, *keys[1:, starts], *lists], names
            )

    return samples.mapInArrow(
        split_batches,
        """project_id string, groups array<bigint>, stripe bigint, band bigint,
        positions array<bigint>, shares array<double>""",
    )


def _compute_block_rank_sums(patch: pa.Table) -> pa.Table:
    """Sum ranks within a block by column, gene and group. The largest read fraction has rank 1."""
    positions, fractions = (
        pc.list_flatten(patch[key]).to_numpy() for key in ("positions", "shares")
    )
    order = np.lexsort((-fractions, positions))
    rows = pc.list_parent_indices(patch["shares"].combine_chunks()).to_numpy()[order]
    positions = positions[order]
    fractions = fractions[order]
    rank_sums = []
    for column in range(len(patch["groups"][0])):
        groups = pc.list_element(patch["groups"], column).take(rows)
        has_label = groups.is_valid().to_numpy()
        genes = positions[has_label]
        is_run_start = (np.diff(genes, prepend=-1) != 0) | (
            np.diff(fractions[has_label], prepend=0) != 0
        )
        starts = np.flatnonzero(is_run_start)
        n_tied = np.diff(starts, append=len(genes))
        midranks = starts - np.searchsorted(genes, genes[starts]) + (n_tied + 1) / 2
        run_ids = np.cumsum(is_run_start) - 1
        values = {
            "rank": midranks[run_ids],
            "ties": n_tied[run_ids] ** 2.0 - 1,
            "n_tied": n_tied[run_ids],
        }
        totals = (
            pa.table({"position": genes, "group": groups.drop_null(), **values})
            .group_by(["position", "group"], use_threads=False)
            .aggregate(
                [("rank", "count"), ("rank", "sum"), ("ties", "sum"), ("n_tied", "max")]
            )
            .rename_columns(
                {"rank_count": "n", "ties_sum": "ties", "n_tied_max": "largest_tie"}
            )
        )
        constants = {
            "project_id": patch["project_id"][0],
            "band": patch["band"][0],
            "column": column,
        }
        for name, value in constants.items():
            totals = totals.append_column(name, pa.repeat(value, len(totals)))
        rank_sums.append(totals)
    return pa.concat_tables(rank_sums)


def _merge_band_rank_sums(rank_sums: DataFrame) -> DataFrame:
    """Merge per-band rank sums across each test and count its positive values as `n_positive`."""
    test_window = Window.partitionBy(*_TEST_KEYS)
    higher_bands = test_window.orderBy(desc("band")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    n_higher = coalesce(F.sum("n").over(higher_bands), lit(0))
    return (
        rank_sums.withColumns(
            {"n_higher": n_higher, "n_positive": F.sum("n").over(test_window)}
        )
        .groupBy(*_TEST_KEYS, "n_positive", "group")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("rank_sum") + col("n") * col("n_higher")).alias("rank_sum"),
            F.sum("ties").alias("ties"),
            F.max("largest_tie").alias("largest_tie"),
        )
    )


def _compute_h_statistics(groups: DataFrame) -> DataFrame:
    """Compute H from the groups with positive values. Absent groups contain only tied zeros."""
    n_ids = col("n_ids")
    n_positive = col("n_positive")
    size = col("size")
    n_zeros = n_ids - n_positive
    # Deviation from the mean rank, for a single zero and summed over a group.
    zero_deviation = n_positive / 2
    deviation = (
        col("rank_sum")
        - col("n") * (n_ids + 1) / 2
        + (size - col("n")) * zero_deviation
    )
    ss_between = F.sum(deviation**2 / size) + (n_ids - F.sum(size)) * zero_deviation**2
    scaled_ss_total = n_positive * (
        n_ids**2 + n_ids * n_zeros + n_zeros**2 - 1
    ) - F.sum("ties")
    has_variance = F.max("largest_tie") < n_ids
    return (
        groups.groupBy(*_TEST_KEYS, "n_ids", "n_groups", "n_positive")
        .agg(
            when(has_variance, 12 * ss_between * (n_ids - 1) / scaled_ss_total).alias(
                "statistic"
            )
        )
        .dropna(subset="statistic")
    )


def _compute_p_values(statistics: pa.Array, n_groups: pa.Array) -> pa.Array:
    values = statistics.to_numpy()
    dofs = n_groups.to_numpy() - 1
    p_values = np.empty(len(values))
    for dof in np.unique(dofs).tolist():
        p_values[dofs == dof] = chi_square_sf(values[dofs == dof], dof)
    return pa.array(np.maximum(p_values, MIN_P_VALUE))


def _with_q_values(tests: DataFrame) -> DataFrame:
    """Add Benjamini-Hochberg q-values. Each window partition holds only one row per gene."""
    window = Window.partitionBy("project_id", "column")
    rank = row_number().over(window.orderBy("p_value", "position"))
    scaled = tests.withColumn("scaled", col("p_value") * count("*").over(window) / rank)
    return scaled.withColumn(
        "q_value", F.min("scaled").over(window.orderBy(desc("p_value")))
    )
