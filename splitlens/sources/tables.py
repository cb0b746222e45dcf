"""Declared schemas of the raw tables and readers for them.

Every reader applies the declared schema (no inference), so a file with an
unexpected type fails loudly, and date filters are expressed on the scan so
that parquet row groups and partitions are pruned.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


EXPERIMENTS_SCHEMA = _schema(
    ("name", S), ("status", S), ("dateCreated", S),
    ("tags", T.ArrayType(S)),
    ("variations", T.ArrayType(_schema(("key", S)))),
    ("phases", T.ArrayType(_schema(("name", S), ("dateStarted", S), ("dateEnded", S)))),
)

# Event and dimension tables: declared column types and the column holding the
# row's date (a timestamp column is reduced to its date part).
TABLES: dict[str, T.StructType] = {
    "experiments": EXPERIMENTS_SCHEMA,
    "assignments": _schema(("experiment_id", S), ("user_id", S), ("variation_id", S),
                           ("event_date", D), ("timestamp_assigned", TS)),
    "first_visits": _schema(("user_id", S), ("first_visit_date", TS), ("platform", S)),
    "active_users": _schema(("user_id", S), ("active_date", D), ("keep_alive_flag", I),
                            ("country", S)),
    "sessions": _schema(("session_id", S), ("user_id", S), ("event_date", D), ("duration", L)),
    "purchases": _schema(("order_id", S), ("user_id", S), ("event_date", D), ("type", S),
                         ("revenue", T.DecimalType(18, 4))),
    "ad_impressions": _schema(("user_id", S), ("event_date", D),
                              ("ad_revenue", T.DecimalType(18, 6))),
    "store_notices": _schema(("notice_id", S), ("store", S), ("user_id", S), ("order_id", S),
                             ("country", S), ("sub_date", TS), ("notification_type", S)),
    "chat_sends": _schema(("event_id", S), ("user_id", S), ("event_date", D), ("prompt_id", L),
                          ("conversation_id", S), ("source", S), ("method", S)),
    "bot_views": _schema(("event_id", S), ("user_id", S), ("event_date", D), ("bot_id", L),
                         ("source", S)),
    "card_shows": _schema(("event_id", S), ("user_id", S), ("event_date", D),
                          ("current_page", S), ("tab_name", S)),
    "app_actions": _schema(("event_id", S), ("user_id", S), ("event_date", D), ("action", S)),
}

ROW_DATE: dict[str, str] = {
    "assignments": "event_date",
    "first_visits": "first_visit_date",
    "active_users": "active_date",
    "sessions": "event_date",
    "purchases": "event_date",
    "ad_impressions": "event_date",
    "store_notices": "sub_date",
    "chat_sends": "event_date",
    "bot_views": "event_date",
    "card_shows": "event_date",
    "app_actions": "event_date",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def row_date(name: str) -> Column:
    """The row date of a table as a DATE column."""
    col = F.col(ROW_DATE[name])
    return F.to_date(col) if isinstance(TABLES[name][ROW_DATE[name]].dataType,
                                         T.TimestampNTZType) else col


def date_range_filter(name: str, start, end) -> Column:
    """Predicate keeping rows whose row date lies in [start, end]; either bound
    may be None, but a row date is always required.

    Timestamp row dates are compared against timestamp bounds, so the
    predicate stays a plain range on the stored column and reaches the scan.
    """
    col = F.col(ROW_DATE[name])
    timed = isinstance(TABLES[name][ROW_DATE[name]].dataType, T.TimestampNTZType)
    cond = col.isNotNull()
    if end is not None:
        end = _as_date(end)
        cond = col < F.lit(str(end + dt.timedelta(days=1))).cast(TS) if timed else col <= F.lit(end)
    if start is not None:
        start = _as_date(start)
        cond = (col >= (F.lit(str(start)).cast(TS) if timed else F.lit(start))) & cond
    return cond


def source_scan(spark: SparkSession, data_dir: str, name: str = "assignments", start=None, end=None) -> DataFrame:
    """Rows of one raw table whose row date lies in [start, end], plus ``row_date``;
    a bound that is not given keeps every dated row on its side.

    Repeated rows and NULLs in other columns are kept; NULL row dates are not.
    """
    if name not in ROW_DATE:
        raise ValueError(f"unknown table {name!r}; known: {sorted(ROW_DATE)}")
    df = read_table(spark, data_dir, name).where(date_range_filter(name, start, end))
    return df.withColumn("row_date", row_date(name))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass
class Sources:
    """Lazy access to the raw tables of one data folder.

    ``bounds`` (first and last day any analysis window needs, including
    look-ahead) is applied to every date-keyed event table as a literal range,
    so Catalyst pushes it to the parquet scan. With ``until`` the event tables
    are as they were at the end of that day: later rows are left out, rows
    without a date stay.
    """

    spark: SparkSession
    data_dir: str
    until: dt.date | None = None
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.data_dir, name)
            if self.until is not None and name != "experiments":
                df = df.where(F.col(ROW_DATE[name]).isNull() | date_range_filter(name, None, self.until))
            self._cache[name] = df
        return self._cache[name]

    def scan(self, name: str, start=None, end=None) -> DataFrame:
        df = self.table(name)
        if end is not None:
            df = df.where(date_range_filter(name, start, end))
        return df
