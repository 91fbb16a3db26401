"""Python and NumPy reference implementations of the jobs, for results that SQL cannot express."""

from __future__ import annotations

import gzip
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import cache

import numpy as np

from tests import snapshots


@dataclass(frozen=True)
class CountFile:
    """A decompressed count file. `lines` is None if the file is empty or corrupt."""

    path: str
    id: str
    modified_at: datetime
    lines: list[str] | None

    @property
    def rows(self) -> list[tuple[str | None, int | None]]:
        return [
            parse_count_line(line) for line in self.lines or [] if is_data_line(line)
        ]

    @property
    def totals(self) -> tuple:
        """(path, id, row count, distinct genes, null counts, total reads) for a file with rows."""
        genes, counts = zip(*self.rows)
        n_genes = len(set(genes) - {None})
        return (
            self.path,
            self.id,
            len(genes),
            n_genes,
            counts.count(None),
            total(counts),
        )


@dataclass(frozen=True)
class Cohort:
    """Standardized expression profiles, with one `matrix` row per sample in `ids` order."""

    ids: list[str]
    genes: list[str]
    matrix: np.ndarray

    def subset(self, ids) -> Cohort:
        selected_ids = set(ids)
        indices = [
            i for i, sample_id in enumerate(self.ids) if sample_id in selected_ids
        ]
        return Cohort([self.ids[i] for i in indices], self.genes, self.matrix[indices])


def split_lines(text: str) -> list[str]:
    lines = re.split(r"\r?\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def is_blank(line: str) -> bool:
    return not line.strip(" \t")


def is_data_line(line: str) -> bool:
    return not is_blank(line) and not line.startswith("_")


def parse_count_line(line: str) -> tuple[str | None, int | None]:
    gene, count, *_ = [*line.split("\t"), ""]
    is_integer = re.fullmatch(r"[+-]?[0-9]+", count) and -(2**31) <= int(count) < 2**31
    return gene or None, int(count) if is_integer else None


def decompress_lines(content: bytes) -> list[str] | None:
    try:
        return split_lines(gzip.decompress(content).decode()) if content else None
    except (EOFError, OSError, zlib.error):
        return None


def read_count_files(data_dir: str) -> list[CountFile]:
    return [
        CountFile(
            file["path"],
            match[1],
            file["modified_at"],
            decompress_lines(file["content"]),
        )
        for file in snapshots.read(data_dir, "landed_files")
        if (
            match := re.fullmatch(r"expression/([^/]+)/[^/]*\.counts\.gz", file["path"])
        )
    ]


def read_cart_texts(data_dir: str, filename: str) -> dict[str, str]:
    files = snapshots.read(data_dir, "cart_files")
    return {
        file["path"]: file["content"]
        for file in files
        if file["path"].endswith(f"/{filename}")
    }


def read_tsv_rows(data_dir: str, filename: str) -> list[dict]:
    """Read all cart exports named `filename`, suffixing duplicate column names with their index."""
    rows = []
    for text in read_cart_texts(data_dir, filename).values():
        header, *lines = (
            line.split("\t") for line in split_lines(text) if not is_blank(line)
        )
        columns = [
            f"{name}{i}" if header.count(name) > 1 else name
            for i, name in enumerate(header)
        ]
        for fields in lines:
            rows.append(
                dict.fromkeys(columns)
                | {name: value for name, value in zip(columns, fields) if value}
            )
    return rows


def total(values) -> int | None:
    """Sum the non-null values, returning None if there are none, like SQL SUM."""
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def read_valid_count_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in snapshots.read(data_dir, "gene_counts")
        if None not in row.values()
    ]


@cache
def cohort(data_dir: str) -> Cohort:
    sums: dict[str, Counter] = defaultdict(Counter)
    for row in read_valid_count_rows(data_dir):
        sums[row["id"]][row["gene_id"]] += row["counts"]
    genes = sorted({gene for gene_sums in sums.values() for gene in gene_sums})
    counts = {
        sample_id: np.array([gene_sums[gene] for gene in genes])
        for sample_id, gene_sums in sums.items()
    }
    ids = sorted(
        sample_id for sample_id, row in counts.items() if row.min() < row.max()
    )
    profiles = [
        (counts[sample_id] - counts[sample_id].mean()) / counts[sample_id].std(ddof=1)
        for sample_id in ids
    ]
    return Cohort(ids, genes, np.array(profiles).reshape(len(ids), len(genes)))


def get_min_value_per_file(data_dir: str, column: str, normalize=str) -> dict[str, str]:
    values_by_file = defaultdict(list)
    for row in snapshots.read(data_dir, "sample_sheet"):
        if row["file_id"] is not None and row[column] is not None:
            values_by_file[row["file_id"]].append(normalize(row[column]))
    return {file_id: min(values) for file_id, values in values_by_file.items()}


def compute_pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - row, axis=1) for row in left]).reshape(
        len(left), -1
    )


def find_nearest_neighbors(
    points: np.ndarray,
    k: int = 15,
    queries: np.ndarray | None = None,
    decimals: int = 4,
) -> np.ndarray:
    """Return indices of the k nearest points to each query, or to each point excluding itself."""
    distances = compute_pairwise_distances(
        points if queries is None else queries, points
    ).round(decimals)
    if queries is None:
        np.fill_diagonal(distances, np.inf)
        k = min(k, len(points) - 1)
    return distances.argsort(axis=1, kind="stable")[:, :k]


def count_preserved_neighbors(
    true_neighbors: np.ndarray, embedding_neighbors: np.ndarray
) -> np.ndarray:
    return np.array(
        [len(set(a) & set(b)) for a, b in zip(true_neighbors, embedding_neighbors)]
    )


def compute_principal_axes(
    matrix: np.ndarray, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit PCA axes as columns, each with its largest loading positive, and their variances."""
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    n_axes = min(n_axes, np.count_nonzero(singular_values > 1e-6))
    axes = axes[:n_axes].T
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_axes)])
    return axes * signs, singular_values[:n_axes] ** 2 / (len(matrix) - 1)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    roots = {}
    for root in sorted(nodes):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - roots.keys()
    return roots


def compute_modularity(edges, communities: dict) -> float:
    degrees = Counter(communities[node] for edge in edges for node in edge)
    n_internal_edges = sum(communities[a] == communities[b] for a, b in edges)
    return n_internal_edges / len(edges) - sum(
        (d / (2 * len(edges))) ** 2 for d in degrees.values()
    )


def compute_kmeans_inertia(matrix: np.ndarray, k: int, seed: int) -> float:
    """Run k-means++ once to convergence and return the within-cluster sum of squared distances."""
    rng = np.random.default_rng(seed)
    centers = matrix[[rng.integers(len(matrix))]]
    while len(centers) < k:
        squared_distances = compute_pairwise_distances(centers, matrix).min(axis=0) ** 2
        centers = np.vstack(
            [centers, rng.choice(matrix, p=squared_distances / squared_distances.sum())]
        )
    labels = None
    while True:
        distances = compute_pairwise_distances(centers, matrix)
        if np.array_equal(labels, labels := distances.argmin(axis=0)):
            return float((distances.min(axis=0) ** 2).sum())
        centers = np.array(
            [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
        )


def compute_roc_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    return (
        float(np.mean(np.sign(scores[is_positive, None] - scores[~is_positive])) + 1)
        / 2
    )
