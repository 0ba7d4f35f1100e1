"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join the non-key columns of `dimension` to `facts` on `join_key`. Null keys never match.

    The dimension should have one row per key, or one that satisfies `where`. It grows with the data, so there is no
    broadcast hint: Spark broadcasts it only if its size is under the threshold. Otherwise adaptive query execution
    splits the facts of a hot or null key across many tasks and replicates the matching dimension row to each.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, which a dimension that was
    just grouped by the key would skip. Joining on `greatest(key, key)`, which equals the key but is opaque to the
    planner, forces that shuffle and adds no cost to a broadcast join.
    """
    lookup_df = dimension.withColumnRenamed(join_key, "_key")
    condition = F.expr(f"{join_key} = greatest(_key, _key)")
    return facts.join(
        lookup_df, condition if where is None else condition & where, how
    ).drop("_key")


def remap_ids(df: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    """Remap `column` using an `old_id` to `new_id` mapping and add `was_remapped`. Unmapped ids are unchanged."""
    replacements = id_map.filter("new_id IS NOT NULL").select(
        F.col("old_id").alias(column), "new_id"
    )
    return (
        lookup(df, replacements, column)
        .withColumns(
            {
                column: F.coalesce("new_id", column),
                "was_remapped": F.isnotnull("new_id"),
            }
        )
        .drop("new_id")
    )
