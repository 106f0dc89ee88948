"""Store results and rejected rows as two partitions of one table, so one write commits both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from voxmood.sources.tables import save_and_reload_table

AREA = "area"


def with_area_column(df: DataFrame, is_rejected: Column) -> DataFrame:
    """Add the partition column that routes each row to ``area=results`` or ``area=quarantine``."""
    return df.withColumn(AREA, when(is_rejected, "quarantine").otherwise("results"))


def write_with_quarantine(df: DataFrame, is_rejected: Column, folder: str) -> DataFrame:
    """Write a new table with rejected rows quarantined, then read back and return all its rows."""
    return save_and_reload_table(
        with_area_column(df, is_rejected), folder, partition_by=[AREA]
    )


def get_results(df: DataFrame) -> DataFrame:
    return df.where(col(AREA) == "results").drop(AREA)


def get_quarantined(df: DataFrame) -> DataFrame:
    return df.where(col(AREA) == "quarantine").drop(AREA)
