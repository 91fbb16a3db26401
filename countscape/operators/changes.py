"""Change detection between two versions of a table of packed samples.

Array columns account for nearly all of the table's size. They are compared by a 64-bit hash, so
only the arrays of changed samples are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from countscape.operators.expression import unpack_samples
from countscape.operators.joins import join_lookup
from countscape.schemas import LABEL_COLUMNS
from countscape.session import checkpoint


def find_changed_ids(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids whose rows differ between two tables, taking duplicates into account."""
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    count_deltas = signed.groupBy(*old.columns).agg(F.sum("_sign").alias("_surplus"))
    return count_deltas.filter(col("_surplus") != 0).select("id").distinct()


def diff_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the 'added', 'changed' and 'removed' (id, gene_id) pairs with old and new counts."""
    changed_ids = checkpoint(find_changed_ids(_hash_samples(old), _hash_samples(new)))

    def unpack_changed(samples: DataFrame, alias: str) -> DataFrame:
        gene_counts = unpack_samples(
            join_lookup(samples, changed_ids, "id", "left_semi")
        )
        return gene_counts.select("id", "gene_id", struct("counts").alias(alias))

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        unpack_changed(old, "old")
        .join(unpack_changed(new, "new"), ["id", "gene_id"], "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "id",
            "gene_id",
            change_type.alias("change"),
            col("old.counts").alias("old_counts"),
            col("new.counts").alias("new_counts"),
        )
    )


def diff_gold_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `change` type and the old and new row counts for each id in either gold table.

    The change type is the first match among 'added', 'removed', 'recounted' (arrays differ),
    'relabeled' (row labels differ) and 'kept'.
    """

    def summarize_by_id(gold: DataFrame, prefix: str) -> DataFrame:
        summary = _hash_samples(gold).groupBy("id").agg(count("*"), F.min("hash"))
        return summary.toDF("id", f"{prefix}_rows", f"{prefix}_hash")

    relabeled_ids = find_changed_ids(
        old.select("id", *LABEL_COLUMNS), new.select("id", *LABEL_COLUMNS)
    )
    change_type = (
        when(isnull("old_rows"), "added")
        .when(isnull("new_rows"), "removed")
        .when(col("old_hash") != col("new_hash"), "recounted")
        .when(col("is_relabeled"), "relabeled")
        .otherwise("kept")
    )
    return (
        summarize_by_id(old, "old")
        .join(summarize_by_id(new, "new"), "id", "full")
        .join(relabeled_ids.withColumn("is_relabeled", lit(True)), "id", "left")
        .select("id", change_type.alias("change"), "old_rows", "new_rows")
        .fillna(0)
    )


def _hash_samples(samples: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so zip each count with its gene id to preserve its position.
    return samples.select(
        "id", xxhash64(arrays_zip("gene_id", "counts_arr")).alias("hash")
    )
