"""Machine learning plans that train models on the data folder's earlier rows and apply them to later rows."""

from pyspark.sql import DataFrame, SparkSession

from fieldstream.functions.measures import is_plausible
from fieldstream.functions.times import TimestampLike
from fieldstream.jobs import predictions
from fieldstream.models.climate_groups import climate_groups
from fieldstream.plans.inputs import read_table, read_tables
from fieldstream.sources.warehouse import Warehouse
from fieldstream.tables import FIELD_RECORDS, READINGS, STATIONS


def station_climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by climate."""
    return climate_groups(*read_tables(spark, data_dir, STATIONS, READINGS))


def train_leaf_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the leaf health classifier and return its predictions for photos from `cutoff` onwards."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return predictions.train_leaf_model(
        warehouse, cutoff, model_path or f"{warehouse.root}/leaf_model.json"
    )


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike
) -> DataFrame:
    """Return forecast and measured hourly temperatures per station for the day starting at `cutoff`."""
    return predictions.forecast_next_day(Warehouse.copy_of(spark, data_dir), cutoff)


def estimate_missing_humidity(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike
) -> DataFrame:
    """Return estimated and measured humidity for readings from `cutoff` onwards."""
    imputed_readings = predictions.fill_missing_humidity(
        Warehouse.copy_of(spark, data_dir), cutoff
    )
    return imputed_readings.filter(is_plausible("temperature")).select(
        *READINGS.key, "measured_humidity", "estimated_humidity"
    )


def predict_harvest_yield(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """Return the predicted and actual yield of each parcel for a season."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return predictions.estimate_yields(
        warehouse, read_table(spark, data_dir, FIELD_RECORDS), season
    )
