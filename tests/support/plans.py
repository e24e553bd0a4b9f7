"""Registry of all plans, each callable with only a SparkSession and a data directory."""

from fieldstream import cli
from fieldstream.plans import season

PLANS = cli.PLANS | cli.get_public_functions(season)
