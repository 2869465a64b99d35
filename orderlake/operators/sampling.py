"""Reproducible stratified Bernoulli sampling.

``DataFrame.sampleBy`` draws from ``rand(seed)``, whose stream depends on how
the rows are partitioned, so the same seed can give a different sample after a
repartition or on a different cluster.  Here each row's draw is a hash of the
seed, its stratum and its key, so a row's fate depends only on its own values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def keyed_uniform(seed: int, *cols: Column) -> Column:
    """A repeatable draw in [0, 1) from the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SCALE)) / F.lit(float(_SCALE))


def stratified_sample(df: DataFrame, key: str, stratum: str, fraction, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (a number, or a dict per stratum value)."""
    draw = keyed_uniform(seed, F.coalesce(F.col(stratum).cast("string"), F.lit("\u0000null")), F.col(key))
    if isinstance(fraction, dict):
        rate = F.lit(0.0)
        for value, p in fraction.items():
            cond = F.col(stratum).isNull() if value is None else (F.col(stratum) == F.lit(value))
            rate = F.when(cond, F.lit(float(p))).otherwise(rate)
    else:
        rate = F.lit(float(fraction))
    return df.where(draw < rate)
