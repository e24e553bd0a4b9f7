"""Standard reports for the 2024/25 season: plans with preset date ranges, names and cutoffs.

They require only a data folder and serve as examples for configuring another season's reports.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldstream.plans import farms, imagery, learning, quality, storage, weather

MAIN_STATION = 1
MAIN_AREA = "gran_sulmerú"
MAIN_VARIETIES = ("QZ-221", "VR-58", "Ñandé 9")

FIRST_DAY = date(2024, 10, 1)
EARLY_OCTOBER = (FIRST_DAY, "2024-10-10 23:59:59")
NEW_YEARS_EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)
LAST_IMAGE_DAY = date(2025, 1, 11)
# The schedule fires on every tenth day of the month, so two runs fall on consecutive days at New Year.
SCHEDULED_RUNS = (date(2024, 12, 21), NEW_YEARS_EVE, NEW_YEAR, LAST_IMAGE_DAY)


def station_registers_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main station's readings for early October."""
    return weather.station_registers_in_range(
        spark, data_dir, MAIN_STATION, *EARLY_OCTOBER
    )


def daily_temperature_and_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature and rainfall for early October."""
    return weather.daily_temperature_and_rain(spark, data_dir, *EARLY_OCTOBER)


def hourly_temperature_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly temperatures starting from the last day of 2024."""
    return weather.hourly_temperature_last_day(spark, data_dir, now=NEW_YEAR)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily extremes for early October."""
    return weather.daily_extremes(spark, data_dir, *EARLY_OCTOBER)


def hourly_station_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly temperatures across stations for early October."""
    return weather.hourly_station_comparison(spark, data_dir, *EARLY_OCTOBER)


def weekly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly rainfall for October."""
    return weather.weekly_precipitation(
        spark, data_dir, FIRST_DAY, "2024-10-31 23:59:59"
    )


def hourly_heat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly heat index for early October."""
    return weather.hourly_heat_index(spark, data_dir, *EARLY_OCTOBER)


def daily_station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily completeness of readings for Q4 2024."""
    return quality.daily_station_completeness(spark, data_dir, FIRST_DAY, NEW_YEARS_EVE)


def volume_growth_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate storage requirements from the main station's first five days."""
    return storage.volume_growth_study(spark, data_dir, MAIN_STATION, FIRST_DAY)


def cascade_delete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the stations that stopped reporting before December."""
    return storage.cascade_delete_stations(spark, data_dir, silent_since="2024-12-01")


def load_images_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the images from 21 December to 2 January."""
    return imagery.load_images_date_range(
        spark, data_dir, date(2024, 12, 21), date(2025, 1, 2)
    )


def load_images_for_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main area's latest images."""
    return imagery.load_images_for_area(
        spark, data_dir, MAIN_AREA, date(2024, 12, 30), LAST_IMAGE_DAY
    )


def load_images_last_ten_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled image loads from 21 December to 11 January."""
    return imagery.load_images_last_ten_days(spark, data_dir, SCHEDULED_RUNS)


def image_etags_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ETags of the images from 1 December to 1 January."""
    return imagery.image_etags_in_range(spark, data_dir, "2024-12-01", NEW_YEAR)


def plan_image_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed to backfill the season's missing imagery."""
    return imagery.plan_image_backfill(
        spark, data_dir, date(2024, 9, 18), LAST_IMAGE_DAY
    )


def fetch_one_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the main area's NDVI images on both sides of the storage tier boundary."""
    return imagery.fetch_one_image(
        spark, data_dir, MAIN_AREA, "ndvi", [NEW_YEARS_EVE, NEW_YEAR, date(2025, 1, 2)]
    )


def filter_harvest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main varieties' mid-range harvest records for the 2024 and 2025 seasons."""
    return farms.filter_harvest_records(
        spark, data_dir, (2024, 2025), MAIN_VARIETIES, 90.0, 130.0
    )


def area_values_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels' index values for late December."""
    return farms.area_values_in_range(
        spark, data_dir, date(2024, 12, 15), NEW_YEARS_EVE
    )


def train_leaf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the leaf classifier on photos from before 10 December."""
    return learning.train_leaf_classifier(spark, data_dir, cutoff="2024-12-10")


def forecast_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly temperatures for the last day of 2024."""
    return learning.forecast_hourly_temperature(spark, data_dir, cutoff=NEW_YEARS_EVE)


def estimate_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate humidity from 21 December onwards."""
    return learning.estimate_missing_humidity(spark, data_dir, cutoff="2024-12-21")


def predict_harvest_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict harvest yields for the 2025 season."""
    return learning.predict_harvest_yield(spark, data_dir, season=2025)
