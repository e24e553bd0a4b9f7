"""Predict each parcel's yield for a season from earlier harvests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    regexp_replace,
    regr_slope,
    upper,
    when,
)

from fieldstream.functions.numbers import finite_or_null, zero_if_null
from fieldstream.scratch import checkpoint_eagerly, staged

# Shrinkage penalty per grouping column, coarsest first, expressed as a number of pseudo-harvests with zero residual.
# This keeps groups with few harvests close to the coarser estimate.
EFFECT_PENALTIES = {"variety": 1.0, "area_id": 2.0, "parcel_id": 2.0}


def predict_yield(records: DataFrame, parcels: DataFrame, season: int) -> DataFrame:
    """Return each active parcel's `predicted_yield` for the season, fitted on earlier ones, and its `actual_yield`.

    The model is a linear trend across seasons plus variety, area and parcel effects. Each effect is the regularized
    mean of the residuals from the previous terms, so fitting takes one aggregation per effect, regardless of the
    number of areas and parcels. Duplicate harvest records are resolved by keeping the lowest `record_id`.
    """
    yields = (
        records.filter("kind = 'harvest'")
        .groupBy("parcel_id", (col("season") - season).alias("ahead"))
        .agg(finite_or_null(min_by("amount", "record_id")).alias("amount"))
        .join(parcels, "parcel_id", "left_semi")
    )
    yields = checkpoint_eagerly(yields.dropna())
    season_offset = col("ahead")
    amount = col("amount")
    mean_yield, mean_offset, slope = (
        yields.filter(season_offset < 0)
        .agg(avg(amount), avg(season_offset), regr_slope(amount, season_offset))
        .first()
    )

    intercept = lit(mean_yield).cast("double") - (slope or 0.0) * (mean_offset or 0.0)
    parcel_stats = yields.groupBy("parcel_id").agg(
        count_if(season_offset < 0).alias("harvests"),
        F.sum(
            when(season_offset < 0, amount - intercept - (slope or 0.0) * season_offset)
        ).alias("unexplained"),
        F.max(when(season_offset == 0, amount)).alias("actual_yield"),
    )
    fitted = parcels.select(
        "parcel_id",
        "area_id",
        "active",
        coalesce(upper(regexp_replace("variety", r"\s", "")), lit("")).alias("variety"),
        intercept.alias("predicted_yield"),
    ).join(parcel_stats, "parcel_id", "left")

    fitted = checkpoint_eagerly(fitted)
    for group_key, penalty in EFFECT_PENALTIES.items():
        effect = zero_if_null(
            F.sum("unexplained") / (F.sum("harvests") + penalty)
        ).alias("effect")
        updates = {
            "predicted_yield": col("predicted_yield") + col("effect"),
            "unexplained": col("unexplained") - col("harvests") * col("effect"),
        }
        fitted = (
            fitted.join(staged(fitted.groupBy(group_key).agg(effect)), group_key)
            .withColumns(updates)
            .drop("effect")
        )
    return fitted.filter("active").select(
        "parcel_id", "predicted_yield", "actual_yield"
    )
