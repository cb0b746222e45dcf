"""The analysis context: raw sources plus the windows being analysed.

A window is ``(experiment_id, start_date, end_date)``, both ends inclusive, one
row per experiment. To analyse several windows of one experiment at once, each
gets an ``experiment_id`` of its own and names the experiment in ``logged_as``.
Windows come from the experiment catalogue, so their count is bounded by the
number of experiments and phases, never by event volume; that is why they are
broadcast to every join that needs them.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.sources.tables import Sources

# How far past a window's end a metric may look (day-15 retention is the
# farthest).
MAX_LOOKAHEAD_DAYS = 15

WINDOW_SCHEMA = T.StructType([T.StructField("experiment_id", T.StringType()),
                              T.StructField("start_date", T.DateType()),
                              T.StructField("end_date", T.DateType())])


@dataclass
class Analysis:
    """Sources, windows and the literal date range every scan is cut to."""

    sources: Sources
    windows: DataFrame
    first_day: dt.date
    last_day: dt.date
    shared: bool = False
    base: "Analysis | None" = None
    _memo: dict = field(default_factory=dict)
    _lock: threading.RLock = field(default_factory=threading.RLock)
    _key_locks: dict = field(default_factory=dict)

    @classmethod
    def build(cls, sources: Sources, windows: DataFrame, shared: bool = False) -> "Analysis":
        """Analysis of ``windows``; with ``shared`` the intermediates used by
        several metrics (attributions, first visits) are materialised once."""
        named = [F.col("logged_as").cast("string")] if "logged_as" in windows.columns else []
        schema = T.StructType(WINDOW_SCHEMA.fields + [T.StructField("logged_as", T.StringType()) for _ in named])
        windows = windows.select(
            F.col("experiment_id").cast("string"),
            F.col("start_date").cast("date"),
            F.col("end_date").cast("date"),
            *named,
        ).where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        # The windows are a dimension of one row per catalogued experiment, so
        # they are brought to the driver once: every later plan then joins a
        # small local relation instead of re-reading and re-parsing the
        # catalogue, and the date bounds for scan pruning come for free.
        rows = windows.collect()
        local = sources.spark.createDataFrame(rows, schema)
        if rows:
            lo, hi = min(r["start_date"] for r in rows), max(r["end_date"] for r in rows)
        else:
            lo = hi = dt.date(1970, 1, 1)
        if shared:
            from splitlens.runtime import join_in_place
            join_in_place(sources.spark)
        return cls(sources=sources, windows=local, first_day=lo, last_day=hi, shared=shared)

    def starting(self, days_before: int) -> "Analysis":
        """The same windows, with event scans that start earlier."""
        return replace(self, first_day=self.first_day - dt.timedelta(days=days_before), base=None, _memo={},
                       _lock=threading.RLock(), _key_locks={})

    def at(self, windows: DataFrame) -> "Analysis":
        """An analysis of ``windows``, all of them among the windows of this one.
        What this one has stored of the logs serves it too."""
        own = Analysis.build(self.sources, windows, self.shared)
        return replace(own, first_day=self.first_day, last_day=self.last_day, base=self)

    @property
    def spark(self):
        return self.sources.spark

    def bcast_windows(self) -> DataFrame:
        return F.broadcast(self.windows.drop("logged_as"))

    def exposures(self) -> DataFrame:
        """The exposure log. An analysis of several metrics reads the raw log
        once and attributes users from its compact form."""
        from splitlens.operators.attribution import compact_log
        log = self.sources.table("assignments")
        base = self.base or self
        return self.log_memo("exposures", lambda: compact_log(self.by_user(log), base.windows)) if self.shared else log

    def by_user(self, df: DataFrame) -> DataFrame:
        """``df`` as an analysis of several metrics joins it: every frame keyed
        by user is parted by user once, and no metric has to move it again."""
        if not self.shared:
            return df
        from splitlens.runtime import parted_by
        return parted_by(df, "user_id")

    def scan(self, name: str, lookahead_days: int = 0, history: bool = False) -> DataFrame:
        """Rows of ``name`` from the first window day (or all history) up to
        the last window day plus ``lookahead_days``."""
        end = self.last_day + dt.timedelta(days=lookahead_days)
        return self.sources.scan(name, None if history else self.first_day, end)

    def reused(self, df: DataFrame) -> DataFrame:
        """A frame a metric reads more than once: materialised so its inputs
        are aggregated once (frames memoised by a shared analysis already
        are)."""
        if self.shared:
            return df
        from splitlens.runtime import materialize
        return materialize(df)

    def log_memo(self, key, build):
        """As :meth:`memo`, for what depends on the logs and the analysed days but
        not on the single windows."""
        return (self.base or self).memo(key, build)

    def memo(self, key, build):
        """Build a shared intermediate, keyed by user, once per analysis (and
        materialise it when the analysis serves several metrics).

        Each key has its own lock: concurrent metric jobs wait only for the
        frame they need, and different frames are built at the same time.
        """
        with self._lock:
            if key in self._memo:
                return self._memo[key]
            key_lock = self._key_locks.setdefault(key, threading.RLock())
        with key_lock:
            with self._lock:
                if key in self._memo:
                    return self._memo[key]
            df = build()
            if self.shared:
                from splitlens.runtime import materialize
                df = materialize(df, "user_id")
            with self._lock:
                self._memo[key] = df
            return df
