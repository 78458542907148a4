"""Skew-aware lookup joins that broadcast small lookup tables and salt hot keys for large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)

from tenurekit.runtime import stage

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20

ROWS_PER_SALT = 200_000
SALT_SLOTS = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check it against the broadcast limits, counting string, binary and nested columns at full size."""
    row_bytes = lit(8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            row_bytes += coalesce(octet_length(to_json(name)), lit(0))
    n_rows, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table with one or a few rows per join key. `how` is "left" or "inner".

    A lookup within the broadcast limits is broadcast to avoid shuffling the facts. A larger one uses a salted
    shuffle join that spreads each hot key across tasks in proportion to its row count.
    """
    return lookup_joins(facts, [(lookup, on)], fits_broadcast(lookup), how)


def lookup_joins(
    facts: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    can_broadcast: bool,
    how: str = "left",
) -> DataFrame:
    """Join several (lookup, join keys) pairs derived from one table. `can_broadcast` is its `fits_broadcast` result."""
    joined = facts
    for lookup, on in lookups:
        if can_broadcast:
            joined = joined.join(broadcast(lookup), list(on), how)
        else:
            hot_keys = _hot_keys(facts, on, count("*") / ROWS_PER_SALT)
            joined = _salted_join(
                joined, lookup, on, how, hot_keys, spark_partition_id()
            )
    return joined


def load_balanced_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    load: Column,
    salt_expr: Column,
) -> DataFrame:
    """Run a salted inner join for fact rows of uneven cost, where `load` is a row's cost as a fraction of one task.

    Each key is spread across as many tasks as its total load requires, using the integer expression `salt_expr`.
    """
    return _salted_join(
        facts, lookup, on, "inner", _hot_keys(facts, on, F.sum(load)), salt_expr
    )


def _hot_keys(facts: DataFrame, on: Sequence[str], tasks_per_key: Column) -> DataFrame:
    """Return the number of salts for each hash bucket that contains a hot key. Other keys need no salting.

    A bucket gets the salt count of its hottest key, so at most `SALT_SLOTS` rows cover all hot keys.
    """
    hot_keys = (
        facts.groupBy(xxhash64(*on).alias("hash"))
        .agg(tasks_per_key.alias("tasks"))
        .filter(col("tasks") > 1)
    )
    buckets = hot_keys.groupBy(pmod("hash", lit(SALT_SLOTS)).alias("_slot"))
    return stage(buckets.agg(ceil(F.max("tasks")).alias("_salts")), "hot-keys")


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    salt_expr: Column,
) -> DataFrame:
    """Join on salted keys, replicating the lookup rows of each hot key once per salt.

    A fact row's salt is `salt_expr` modulo the salt count. Salting by partition ID spreads even identical rows and is
    stable across task retries.
    """
    is_hot = pmod(xxhash64(*on), lit(SALT_SLOTS)) == col("_slot")
    n_salts = coalesce("_salts", lit(1))
    salted_facts = facts.join(broadcast(hot_keys), is_hot, "left").select(
        *facts.columns, pmod(salt_expr, n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(broadcast(hot_keys), is_hot, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
