"""Range checks for sensor measurements."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Physically plausible range of each measure, with inclusive bounds.
PLAUSIBLE_LIMITS = {
    "temperature": (-10.0, 50.0),
    "radiation": (0.0, 1500.0),
    "relative_humidity": (0.0, 100.0),
    "precipitation": (0.0, 100.0),
    "wind_speed": (0.0, 150.0),
    "wetness": (0.0, 10.0),
    "wind_direction": (0.0, 360.0),
    "heat_index": (-10.0, 70.0),
}


def is_plausible(measure: str) -> Column:
    """Check that the measure is within its plausible range. Supports predicate pushdown when used as a filter."""
    return col(measure).between(*PLAUSIBLE_LIMITS[measure])


def plausible_or_null(measure: str) -> Column:
    """Return the measure, or null if it is NaN or out of range."""
    return when(is_plausible(measure), col(measure))
