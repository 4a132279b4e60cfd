"""The eight star reports as SQL text, run with ``spark.sql`` over registered tables.

The statements live beside this module as ``<report>.sql``; each must return the
same rows as the DataFrame report of the same name.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.plans import reports
from parcelmart.plans.star import Star

REPORTS = (
    "hub_daily_counts",
    "top_delayed_hubs",
    "hub_weight_rank",
    "running_delivered",
    "delay_rate_change",
    "partner_top_n",
    "duplicate_events",
    "hourly_volume",
)


def statement(name: str) -> str:
    return resources.files("parcelmart.plans").joinpath("sql", f"{name}.sql").read_text()


def run_sql(spark: SparkSession, star: Star, name: str) -> DataFrame:
    """Run one report's SQL text against the star registered under its table names."""
    star.register(spark)
    return spark.sql(statement(name))


def run_statements(session: SparkSession, text: str) -> list[DataFrame]:
    """Run SQL statements that each end with a semicolon at the end of a line."""
    return [session.sql(part) for part in re.split(r";[ \t]*(?:\n|$)", text) if part.strip()]


def published_columns(spark: SparkSession, database: str) -> DataFrame:
    """Type, rows and filled rows of each column of the published star, read by name in a session of its own."""
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    return reduce(DataFrame.unionAll, run_statements(session, statement("star_columns")))


def compare_with_dataframes(spark: SparkSession, star: Star) -> DataFrame:
    """One row per report: SQL rows, DataFrame rows, and whether they are the same bag.

    Both sides of a report are counted row by row in one pass, so neither is computed twice.
    """
    rows = []
    for name in REPORTS:
        by_sql = run_sql(spark, star, name)
        by_df = getattr(reports, name)(star)
        both = by_sql.select("*", F.lit(1).alias("_sql"), F.lit(0).alias("_df")).unionAll(
            by_df.select(*by_sql.columns, F.lit(0).alias("_sql"), F.lit(1).alias("_df"))
        )
        times = both.groupBy(*by_sql.columns).agg(F.sum("_sql").alias("_sql"), F.sum("_df").alias("_df"))
        sql_rows, df_rows, same = times.agg(F.sum("_sql"), F.sum("_df"), F.every(F.col("_sql") == F.col("_df"))).first()
        rows.append((name, sql_rows or 0, df_rows or 0, same is not False))
    return spark.createDataFrame(rows, "report string, sql_rows bigint, dataframe_rows bigint, matches boolean")
