"""A predictor made of group means, fitted with a few aggregations and stored as tables.

The prediction is the overall mean plus one effect for each factor, a group of
columns. An effect is the mean of what the factors before it leave open, drawn
towards zero where few rows support it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRIOR = 20.0  # rows of no effect that each group is mixed with


def fit_effects(rows: DataFrame, target: str, factors: Sequence[Sequence[str]], path: str, prior: float = PRIOR) -> None:
    """Learn the effects of ``factors`` on ``target`` and store one table for each
    under ``path``. NULL is a group like any other; rows without a target don't count.

    The rows are aggregated once to their combinations of factor values; the
    effects are fitted on these.
    """
    spark, columns = rows.sparkSession, sorted({c for factor in factors for c in factor})
    cells = rows.where(F.col(target).isNotNull()).groupBy(*columns).agg(F.count("*").alias("n"), F.sum(target).alias("open"))
    cells.write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    for i, factor in enumerate([(), *factors]):
        weight = F.sum("n") + (prior if factor else 0.0)
        cells.groupBy(*factor).agg((F.sum("open") / weight).alias("effect")).write.parquet(f"{path}/effect-{i}")
        cells = _with_effect(cells, path, i, factor).withColumn("open", F.col("open") - F.col("n") * F.col("effect")).drop("effect")


def predict_effects(rows: DataFrame, factors: Sequence[Sequence[str]], path: str, name: str) -> DataFrame:
    """Add the prediction ``name`` of stored effects to ``rows``. Groups that were
    never seen have no effect; without any training row the prediction is 0."""
    rows = rows.withColumn(name, F.lit(0.0))
    for i, factor in enumerate([(), *factors]):
        rows = _with_effect(rows, path, i, factor).withColumn(name, F.col(name) + F.col("effect")).drop("effect")
    return rows


def _with_effect(rows: DataFrame, path: str, i: int, factor: Sequence[str]) -> DataFrame:
    """The table of effects has one row per group; adaptive execution broadcasts it if it is small."""
    spark: SparkSession = rows.sparkSession
    effects = spark.read.parquet(f"{path}/effect-{i}")
    effects = effects.select(*[F.col(c).alias(f"{c}__of") for c in factor], F.coalesce("effect", F.lit(0.0)).alias("effect"))
    if not factor:
        return rows.crossJoin(F.broadcast(effects))  # a single row: the mean
    same = F.lit(True)
    for c in factor:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}__of"))
    return rows.join(effects, same, "left").drop(*[f"{c}__of" for c in factor]).fillna(0.0, ["effect"])
