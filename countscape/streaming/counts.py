"""Streaming jobs over count rows (id, gene_id, counts, landed_at).

Rows can arrive a month late and a sample can be resequenced at any time, so no watermark would be
safe. To avoid keeping every sample in a state store indefinitely, these jobs merge each micro-batch
into the target tables, which already hold the running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from countscape.operators import expression
from countscape.operators.joins import join_lookup
from countscape.plans.lake import Lake
from countscape.session import checkpoint
from countscape.streaming.runner import start


def maintain_expression(
    lake: Lake, counts_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the samples affected by each micro-batch into silver/expression."""
    silver_table = lake.table("silver", "expression")

    def process_batch(batch_df: DataFrame, batch_inputs: dict[str, int]) -> None:
        if silver_table.has_consumed(batch_inputs):
            return
        if silver_table.latest():
            updates_df = expression.add_counts(
                silver_table.look_up(expression.get_counted_ids(batch_df)), batch_df
            )
        else:
            updates_df = expression.pack_samples(batch_df)
        silver_table.upsert(updates_df, "id", "adding streamed counts", batch_inputs)

    return start(
        lake,
        "silver-expression",
        counts_df,
        process_batch,
        trigger_interval,
        growing=[silver_table],
    )


def maintain_daily_totals(
    lake: Lake,
    counts_df: DataFrame,
    projects_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain reports/daily-totals: row, distinct sample and read counts per day and project.

    Distinct counts are not additive, so each micro-batch is first appended to reports/sample-days
    as one row per day and sample. Totals for the affected days are then recomputed from that table.
    """
    sample_days_table = lake.table("reports", "sample-days")
    totals_table = lake.table("reports", "daily-totals")

    def process_batch(batch_df: DataFrame, batch_inputs: dict[str, int]) -> None:
        if totals_table.has_consumed(batch_inputs):
            return
        sample_days_df = checkpoint(
            batch_df.groupBy(col("landed_at").cast("date").alias("landed_on"), "id")
            .agg(count("*").alias("n_rows"), F.sum("counts").alias("total_counts"))
            .join(projects_df, "id", "left")
        )
        if not sample_days_table.has_consumed(batch_inputs):
            sample_days_table.append(
                sample_days_df, "adding streamed counts", batch_inputs
            )
        affected_days_df = sample_days_df.select("landed_on").distinct()
        updated_totals_df = (
            join_lookup(
                sample_days_table.read(), affected_days_df, "landed_on", "left_semi"
            )
            .groupBy("landed_on", "project_id")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                count_distinct("id").alias("n_ids"),
                F.sum("total_counts").alias("total_counts"),
            )
        )
        totals_table.upsert(
            updated_totals_df, "landed_on", "adding streamed counts", batch_inputs
        )

    return start(
        lake,
        "daily-totals",
        counts_df,
        process_batch,
        trigger_interval,
        growing=[sample_days_table, totals_table],
    )
