"""Current and historical value counts for a column."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.operators.versioning.table import VersionedTable


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each value, including null, most frequent first."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.orderBy(F.desc("row_count"), column)


def monthly_value_counts(
    table: VersionedTable, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Return start-of-month value counts for the months of ``start_date`` through ``end_date``.

    Counts are a running sum of deltas: a version emits +1 in the first month it is valid and -1 in
    the first month it no longer is, so the cost does not grow with the number of months it spans.
    """
    start_month = start_date.replace(day=1)
    num_months = (
        12 * (end_date.year - start_date.year) + end_date.month - start_date.month + 1
    )

    def ceil_to_month_index(time_column: str) -> Column:
        just_before = F.col(time_column) - timedelta(microseconds=1)
        month_index = (
            12 * (F.year(just_before) - start_month.year)
            + F.month(just_before)
            - start_month.month
            + 1
        )
        return F.least(F.greatest(month_index, F.lit(0)), F.lit(num_months))

    def build_delta(month_column: str, delta: int) -> Column:
        return F.struct(
            F.col(month_column).alias("month"), F.lit(delta).alias("change")
        )

    deltas = (
        table.all_versions()
        .withColumn("enters", ceil_to_month_index("sys_start"))
        .withColumn("leaves", ceil_to_month_index("sys_end"))
        .filter(F.col("enters") < F.col("leaves"))
        .select(
            column,
            F.inline(F.array(build_delta("enters", 1), build_delta("leaves", -1))),
        )
        .groupBy(column, "month")
        .agg(F.sum("change").alias("change"))
    )
    month_window = Window.partitionBy(column).orderBy("month")
    return (
        deltas.withColumn("row_count", F.sum("change").over(month_window))
        .withColumn("until", F.lead("month").over(month_window))
        .filter(F.col("row_count") > 0)
        .withColumn("month", F.explode(F.sequence("month", F.col("until") - 1)))
        .select(
            F.add_months(F.lit(start_month), "month").alias("as_of_date"),
            column,
            "row_count",
        )
    )
