"""Object store keys (`area/product/yyyy-MM-dd.tif`) and storage tiers (hot or cold) for images."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_extract, when

from fieldstream.functions.columns import ColumnOrName, to_column
from fieldstream.functions.times import parse_iso_date

# Images from this year onward are stored in the hot tier.
PARTITION_YEAR = 2025

_KEY_PATTERN = r"^([^/]+)/([^/]+)/([^/]+)\.tif\z"


def object_key(
    area_name: ColumnOrName, product_name: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build an image's object key, or return null if any component is null."""
    slash = lit("/")
    return concat(
        area_name,
        slash,
        product_name,
        slash,
        to_column(day).cast("string"),
        lit(".tif"),
    )


def parse_object_key(key: ColumnOrName) -> dict[str, Column]:
    """Parse a key into `area_name`, `product_name` and `image_date`. The date is null if the key is malformed."""
    return {
        "area_name": regexp_extract(key, _KEY_PATTERN, 1),
        "product_name": regexp_extract(key, _KEY_PATTERN, 2),
        "image_date": parse_iso_date(regexp_extract(key, _KEY_PATTERN, 3)),
    }


def tier_column(day: ColumnOrName, partition_year: int = PARTITION_YEAR) -> Column:
    """Return the storage tier for an image date. Shared by writers and readers so they agree at the year boundary."""
    year = F.year(day)
    return when(year < partition_year, "cold").when(year >= partition_year, "hot")


def tier_for_date(day: date, partition_year: int = PARTITION_YEAR) -> str:
    """Apply the `tier_column` rule to a Python date, to select a tier before reading any data."""
    return "cold" if day.year < partition_year else "hot"
