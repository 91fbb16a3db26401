"""Broadcast and salted joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from countscape.session import checkpoint_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a large `df` to a `lookup` with one row per key, using an inner or any left join.

    Spark does not know the size of an aggregate until it has shuffled both sides, and it does not
    split a skewed join that follows one. The lookup is therefore materialized and measured first.
    If it is small, it is broadcast to avoid shuffling `df`. Otherwise `join_salted` is used.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup, n_bytes = checkpoint_with_metrics(
        lookup, F.sum(octet_length(to_json(struct("*"))))
    )
    if (n_bytes or 0) <= broadcast_bytes:
        return df.join(broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner or left join, salting each hot key of `left` across several tasks.

    A key is hot if it has over `rows_per_task` rows, and only hot keys are replicated in `right`.
    Salting the top 1,000 is enough, since no other key can hold 0.1% of the rows.
    """
    # Null struct fields compare equal, so skewed null keys are salted too.
    key = struct(*keys).alias("_key")
    n_salts = col("_n_salts")
    required_salts = least(ceil(count("*") / rows_per_task), lit(MAX_SALTS))
    skewed_keys = (
        left.groupBy(key).agg(required_salts.alias("_n_salts")).filter(n_salts > 1)
    )
    hot_keys, n_hot_keys = checkpoint_with_metrics(
        skewed_keys.orderBy(n_salts.desc(), "_key").limit(MAX_HOT_KEYS), count("*")
    )
    if n_hot_keys == 0:
        return left.join(right, list(keys), how)

    def with_n_salts(df: DataFrame) -> DataFrame:
        joined = df.select("*", key).join(broadcast(hot_keys), "_key", "left")
        return joined.fillna({"_n_salts": 1}).drop("_key")

    # Use a deterministic salt so that a row goes to the same partition when its task is retried.
    salt = pmod(xxhash64(*left.columns) % n_salts + spark_partition_id(), n_salts)
    salted = with_n_salts(left).withColumn("_salt", salt)
    replicated = with_n_salts(right).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt", "_n_salts"
    )
