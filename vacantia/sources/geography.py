"""The province dimension: one name and one pair of coordinates per province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.schemas import GEOGRAPHY
from vacantia.sources.csv_format import read_csv


def read_geography(spark: SparkSession, path: str) -> DataFrame:
    """Read the dimension from CSV, treating the string ``null`` as a missing coordinate."""
    # Unlike nullValue, nanValue doesn't affect strings, so a province named "null" is preserved.
    provinces = read_csv(spark, path, GEOGRAPHY, nanValue="null").fillna("", "name")
    return provinces.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in ("lat", "long")}
    )


def read_geography_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the dimension from Parquet."""
    return spark.read.schema(GEOGRAPHY).parquet(path)
