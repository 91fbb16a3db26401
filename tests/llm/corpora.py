"""Builders for small test corpora. All text, labels and malformed records are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "id",
        "row",
        "document",
        "place",
        "lines",
        "number",
        "fingerprint",
        "component",
        "score",
    ),
    *("rating", "spans", "blob", "key", "cell", "start", "_hash", "_word", "a.b"),
)


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(table(table_name, rows)).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def write(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet files; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read(data_dir: str, table_name: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(SCHEMAS[table_name])
    )
    return list(zip(*arrow_table.to_pydict().values()))


def words(seed: int, n_words: int) -> list[str]:
    """Generate random words deterministically from `seed`."""
    rng = random.Random(seed)
    letters = "ghjklmnpqruvwxyzé"
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, a very long text and word, and duplicate rows and IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\n"),
        (904, generate_text(904, 200_000)),
        (905, "x" * 300_000),
        (906, "Ünïcode ΣΟΦΟΣ 漢字 \N{DNA DOUBLE HELIX} \x00 it's\N{NO-BREAK SPACE}odd"),
        (907, generate_text(907, 30)),
        (907, generate_text(907, 30)),
        (907, generate_text(908, 30)),
        (None, generate_text(909, 30)),
        (None, None),
        (-5, "one"),
    ]
