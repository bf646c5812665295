"""Predicting days to complete an order from what is known when it is created.

The model is a choice among group medians, the estimator that minimises
absolute error within each group: the overall median, the median per
product type, per craftsman, and per (type, craftsman) backed off to the
type median where a pair has few finished orders.  The choice is made on
the last half-year of the training window (fitting on the earlier part),
then the chosen model is refitted on the whole window.  Every step is a
grouped aggregation and a join on the group key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: candidate groupings; an empty list is the overall median
CANDIDATES: dict[str, list[str]] = {
    "overall": [],
    "type": ["product_type"],
    "craftsman": ["craftsman_id"],
    "type_craftsman": ["product_type", "craftsman_id"],
}


def labelled(lines: DataFrame) -> DataFrame:
    """Finished orders with their whole days from creation to completion."""
    return lines.where((F.col("order_status") == F.lit("done")) & F.col("days").isNotNull())


def fit(train: DataFrame, group: list[str]) -> dict:
    overall = train.agg(F.median("days").alias("m")).first()["m"]
    if not group:
        return {"group": group, "overall": overall, "medians": None, "type": None}
    medians = train.groupBy(*group).agg(F.median("days").alias("m"))
    by_type = train.groupBy("product_type").agg(F.median("days").alias("m_type"))
    return {"group": group, "overall": overall, "medians": medians, "type": by_type}


def predict(model: dict, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_days``: the group median, else the type median, else overall."""
    out = rows
    pieces = [F.lit(model["overall"]).cast("double")]
    if model["type"] is not None:
        out = out.join(model["type"], "product_type", "left")
        pieces.insert(0, F.col("m_type"))
    if model["medians"] is not None:
        out = out.join(model["medians"], model["group"], "left")
        pieces.insert(0, F.col("m"))
    return out.withColumn("predicted_days", F.greatest(F.coalesce(*pieces).cast("double"), F.lit(0.0)))


def mae(predicted: DataFrame) -> float:
    value = predicted.agg(F.avg(F.abs(F.col("days") - F.col("predicted_days")))).first()[0]
    return float("inf") if value is None else float(value)


def choose(train: DataFrame, split: date) -> str:
    """The candidate with the least error on training orders created on or after ``split``."""
    early = train.where(F.col("order_created_date") < F.lit(split))
    late = train.where(F.col("order_created_date") >= F.lit(split))
    scores = {name: mae(predict(fit(early, g), late)) for name, g in CANDIDATES.items()}
    # the type median is the reference: another model must do strictly better to replace it
    best = "type"
    for name, score in scores.items():
        if score < scores[best]:
            best = name
    return best


def predict_completion_days(lines: DataFrame, holdout_from: date = date(2024, 7, 1)) -> DataFrame:
    """Predictions for finished orders created on or after ``holdout_from``."""
    data = labelled(lines)
    train = data.where(F.col("order_created_date") < F.lit(holdout_from))
    held = data.where(F.col("order_created_date") >= F.lit(holdout_from))
    split = date(holdout_from.year - (holdout_from.month <= 6), (holdout_from.month + 5) % 12 + 1, 1)
    chosen = choose(train, split)
    return predict(fit(train, CANDIDATES[chosen]), held)
