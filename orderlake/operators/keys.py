"""Key checks: repeated or NULL keys, repeated unique values, orphans and exact copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key_value, row_count)`` for key values on two or more rows, plus one row for NULL keys."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col("key_value").isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, row_count)`` for non-NULL values on two or more rows; NULLs never violate."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (a left anti join on the key)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(child_key).isNotNull()).join(keys, F.col(child_key) == F.col("_parent_key"), "left_anti")


def not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with ``child_key NOT IN (SELECT parent_key FROM parent)``, with SQL's NULL semantics.

    A NULL among the parent keys makes every comparison unknown, so nothing is
    returned; a NULL child key is returned only when the parent is empty.
    Spark's SQL ``NOT IN`` plans a null-aware join that broadcasts the whole
    parent; here the match is an ordinary left anti join (shuffled or
    broadcast as the planner decides from sizes) and the two NULL rules come
    from two scalar subqueries over the parent.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    parent_rows = keys.agg(F.count(F.lit(1))).scalar()
    parent_nulls = keys.agg(F.count_if(F.col("_parent_key").isNull())).scalar()
    unmatched = child.join(
        keys.where(F.col("_parent_key").isNotNull()).distinct(), F.col(child_key) == F.col("_parent_key"), "left_anti"
    )
    return unmatched.where((parent_nulls == 0) & (F.col(child_key).isNotNull() | (parent_rows == 0)))


def copies_by_key(df: DataFrame, key: str) -> DataFrame:
    """For each key whose full row occurs more than once: the largest number of copies of one version."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    return versions.groupBy(F.col(key).alias("key_value")).agg(F.max("_copies").alias("copies"))
