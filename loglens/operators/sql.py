"""SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name and run ``statement``.

    The views replace any earlier ones of the same names in this session; the
    statement is planned by Catalyst together with the DataFrames behind them.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
