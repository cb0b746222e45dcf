"""Whether the raw tables arrived complete, day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.sources.tables import ROW_DATE, Sources, row_date

USUAL_DAYS = 7


def daily_volume(table: DataFrame, name: str) -> DataFrame:
    """Rows, repeated rows, rows without a user and users per row date.

    Equal rows are counted first, then the rows of each user, so that neither a
    busy day nor a busy user lands whole in one task.
    """
    copies = table.withColumn("_day", row_date(name)).groupBy("_day", *table.columns).agg(F.count("*").alias("_rows"))
    users = copies.groupBy("_day", F.when(F.col("user_id") != "", F.col("user_id")).alias("_user")).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_kinds"))
    return users.groupBy(F.col("_day").alias("row_date")).agg(
        F.sum("_rows").alias("row_count"), (F.sum("_rows") - F.sum("_kinds")).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_user").isNull(), F.col("_rows"))), F.lit(0)).alias("missing_user_rows"), F.count("_user").alias("users"),
    ).withColumn("table_name", F.lit(name))


def log_quality_report(sources: Sources) -> DataFrame:
    """Daily volume of every raw table against the median of the week before.

    Days without rows between a table's first and last day have a row too, and
    rows without a date are counted in one row with a NULL date.
    """
    names = list(ROW_DATE)
    days = reduce(DataFrame.unionByName, [daily_volume(sources.table(name), name) for name in names])
    span = days.groupBy("table_name").agg(F.min("row_date").alias("first"), F.max("row_date").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select("table_name", F.explode(F.sequence("first", "last")).alias("row_date"))
    counts = ["row_count", "repeated_rows", "missing_user_rows", "users"]
    same = (F.col("c.table_name") == F.col("d.table_name")) & F.col("c.row_date").eqNullSafe(F.col("d.row_date"))
    full = calendar.unionByName(days.where(F.col("row_date").isNull()).select("table_name", "row_date")).alias("c").join(days.alias("d"), same, "left")
    full = full.select("c.table_name", "c.row_date", *[F.coalesce(F.col(f"d.{c}"), F.lit(0)).alias(c) for c in counts])
    # One row per table and day: a window over a calendar.
    before = Window.partitionBy("table_name", F.col("row_date").isNull()).orderBy("row_date").rowsBetween(-USUAL_DAYS, -1)
    week = F.sort_array(F.collect_list("row_count").over(before))
    half = F.size("week") / 2
    middle = (F.get("week", F.ceil(half).cast("int") - 1) + F.get("week", F.floor(half).cast("int"))) / 2
    full = full.withColumn("week", week).withColumn("usual_rows", F.when(F.size("week") > 0, middle)).drop("week")
    return full.select("table_name", "row_date", *counts, "usual_rows", F.when(F.col("usual_rows") > 0, F.col("row_count") / F.col("usual_rows") - 1).alias("change"))
