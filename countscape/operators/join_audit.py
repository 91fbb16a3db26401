"""Audit the joins that build the gold table for dropped or duplicated samples.

All metrics are derived from row counts per join key, so the audit stays cheap even when the join
itself would have a large fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
)

from countscape.operators.clinical import case_links, study_records
from countscape.operators.expression import get_counted_ids
from countscape.operators.joins import join_lookup
from countscape.session import checkpoint


def audit_join(
    name: str, left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of inner join metrics, where each input row represents `n` rows."""
    n_left = col("n_left")
    n_right = col("n_right")
    key_counts = (
        left.select(*keys, col("n").alias("n_left"), lit(0).alias("n_right"))
        .unionByName(
            right.select(*keys, lit(0).alias("n_left"), col("n").alias("n_right"))
        )
        .groupBy(*keys)
        .agg(F.sum(n_left).alias("n_left"), F.sum(n_right).alias("n_right"))
    )
    is_joinable = reduce(and_, [col(key).isNotNull() for key in keys])
    is_matched = is_joinable & (n_left > 0) & (n_right > 0)
    return key_counts.agg(
        lit(name).alias("join_name"),
        _sum_or_zero(n_left).alias("left_rows"),
        _sum_or_zero(n_right).alias("right_rows"),
        _sum_or_zero(when(is_matched, n_left * n_right)).alias("out_rows"),
        _sum_or_zero(when(~is_matched, n_left)).alias("left_unmatched"),
        _sum_or_zero(when(~is_matched, n_right)).alias("right_unmatched"),
        count_if(is_joinable & (n_left > 1)).alias("left_repeated_keys"),
        count_if(is_joinable & (n_right > 1)).alias("right_repeated_keys"),
    )


def audit_gold_joins(
    counts: DataFrame, clinical: DataFrame, metadata: DataFrame, sample_sheet: DataFrame
) -> DataFrame:
    """Run `audit_join` on the case-to-file, file-to-sheet and sheet-to-counts joins."""
    one = lit(1)
    records = checkpoint(_count_study_records(clinical))
    links = case_links(metadata).withColumnRenamed("case_id", "case_id0")
    linked = checkpoint(_count_linked_records(records, links))
    samples = get_counted_ids(counts).select(col("id").alias("file_id"), one.alias("n"))
    audits = [
        audit_join("case", records, links.withColumn("n", one), ["case_id0"]),
        audit_join(
            "sheet",
            linked,
            sample_sheet.withColumn("n", one),
            ["file_id", "project_id"],
        ),
        audit_join(
            "gold", _count_sheet_matches(linked, sample_sheet), samples, ["file_id"]
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def audit_sample_attrition(
    counts: DataFrame, clinical: DataFrame, metadata: DataFrame, sample_sheet: DataFrame
) -> DataFrame:
    """Return each counted sample's gold row count and, if it is zero, the first failed check."""
    records = checkpoint(_count_study_records(clinical))
    links = checkpoint(
        case_links(metadata).dropna().withColumnRenamed("case_id", "case_id0")
    )
    known_cases = records.select("case_id0").distinct()
    checks = {
        "no_metadata": metadata,
        "no_case_link": links,
        "no_clinical": join_lookup(links, known_cases, "case_id0", "left_semi"),
        "no_sheet_row": sample_sheet,
    }
    passed_checks = [
        get_counted_ids(counts).select("id", lit("counted"), lit(0)),
        *(df.select("file_id", lit(reason), lit(0)) for reason, df in checks.items()),
        _count_sheet_matches(
            _count_linked_records(records, links), sample_sheet
        ).select("file_id", lit("project_mismatch"), "n"),
    ]
    samples = (
        reduce(DataFrame.union, passed_checks)
        .toDF("id", "cleared", "n")
        .groupBy("id")
        .agg(collect_set("cleared").alias("cleared"), F.sum("n").alias("n_gold_rows"))
        .filter(array_contains("cleared", "counted"))
    )
    outcomes = lit([*checks, "project_mismatch", "in_gold"])
    outcome = array_except(outcomes, "cleared")[0]
    return samples.select("id", outcome.alias("outcome"), "n_gold_rows")


def _count_study_records(clinical: DataFrame) -> DataFrame:
    return (
        study_records(clinical)
        .groupBy("case_id0", "project_id")
        .agg(count("*").alias("n"))
    )


def _count_linked_records(records: DataFrame, links: DataFrame) -> DataFrame:
    linked = records.join(links, "case_id0")
    return linked.groupBy("file_id", "project_id").agg(F.sum("n").alias("n"))


def _count_sheet_matches(linked: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    sheet_counts = sample_sheet.groupBy("file_id", "project_id").agg(
        count("*").alias("n_sheet")
    )
    return linked.join(sheet_counts, ["file_id", "project_id"]).select(
        "file_id", (col("n") * col("n_sheet")).alias("n")
    )


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))
