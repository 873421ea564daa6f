"""Profiles of all columns of many tables in one aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampType


def _as_text(column: str, kind: DataType) -> Column:
    """The column as text that is equal exactly where its values are."""
    value = F.col(f"`{column}`")
    if isinstance(kind, (DoubleType, FloatType)):
        value = value + F.lit(0).cast(kind)  # -0.0 becomes 0.0
    if isinstance(kind, TimestampType):
        value = F.unix_micros(value)  # local time repeats an hour when summer time ends
    return value.cast("string").alias(column)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, row_count, null_count, distinct_count and top_count of every column.

    ``distinct_count`` is exact, and ``top_count`` is the number of rows that hold the most
    frequent value; neither counts NULL. NaN is one value. An empty table has rows of zeros.
    Equal values are counted in the task that reads them, so a value that fills a column costs
    no more than a rare one, and each distinct value crosses the network once for each task.
    """

    def cells(name: str, table: DataFrame) -> DataFrame:
        texts = table.select([_as_text(x.name, x.dataType) for x in table.schema])
        columns = [F.col(f"`{x}`") for x in texts.columns]
        return texts.unpivot([], columns, "column_name", "value").select(F.lit(name).alias("table_name"), "*")

    values = reduce(DataFrame.unionAll, [cells(*x) for x in tables.items()])
    counts = values.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    names = [(name, column, None, 0) for name, table in tables.items() for column in table.columns]
    every = values.sparkSession.createDataFrame(names, "table_name string, column_name string, value string, n long")
    held = F.col("value").isNotNull()
    return (
        counts.unionAll(every)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(held, 0).otherwise(F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.max(F.when(held, F.col("n"))), F.lit(0)).cast("long").alias("top_count"),
        )
    )
