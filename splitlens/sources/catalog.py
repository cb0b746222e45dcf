"""Experiment catalogue: flatten the nested experiment export into windows.

The export is one row per experiment with ``tags``, ``variations`` (arm keys in
order, the first is the control) and ``phases`` (the last one is current).
Dates are ISO-8601 text in UTC; bad or missing values are treated leniently.
All timestamps produced here are UTC wall-clock ``TIMESTAMP_NTZ`` values, so
their dates do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted text form of catalogue dates: ISO-8601 with optional fraction and a
# zone offset such as Z. Parsing with an explicit pattern keeps words such as
# 'now' from being read as the current time.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][.SS][.S]XXX"


def parse_utc(text: Column) -> Column:
    """ISO-8601 text to a UTC wall-clock TIMESTAMP_NTZ; NULL when unparseable."""
    instant = F.try_to_timestamp(text, F.lit(ISO_PATTERN))
    return F.convert_timezone(None, F.lit("UTC"), instant).cast("timestamp_ntz")


def _as_ts(value) -> Column:
    # From text: a datetime literal would be read in the local zone of the
    # machine that plans the query.
    return F.lit(str(value)).cast("timestamp_ntz")


def _as_date(value) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value.date())
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))


def _tags(tags: Column) -> Column:
    # Joined with '_', commas become '_' and spaces are removed.
    return F.translate(F.array_join(tags, "_"), ", ", "_")


def _flatten(raw: DataFrame, as_of) -> DataFrame:
    last = F.try_element_at(F.col("phases"), F.lit(-1))
    end = F.date_trunc("second", parse_utc(last["dateEnded"])).cast("timestamp_ntz")
    return raw.select(
        F.col("name").alias("experiment_id"),
        _tags(F.col("tags")).alias("tags"),
        F.size("variations").cast("int").alias("arm_count"),
        F.get(F.col("variations"), 0)["key"].alias("control_key"),
        F.col("status"),
        F.date_trunc("second", parse_utc(last["dateStarted"])).cast("timestamp_ntz")
        .alias("start_ts"),
        F.when(last.isNull(), F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.coalesce(end, _as_ts(as_of))).alias("end_ts"),
        F.col("dateCreated"),
    )


def experiment_catalog(raw: DataFrame, as_of, min_year: int = 2025) -> DataFrame:
    """One row per experiment: tags, arm count, control key, last phase span.

    Experiments whose creation date parses to a year before ``min_year`` are
    dropped; a missing or unparseable creation date keeps the row.
    """
    flat = _flatten(raw, as_of)
    created_year = F.year(parse_utc(F.col("dateCreated")))
    return (flat.where(created_year.isNull() | (created_year >= F.lit(min_year)))
            .drop("dateCreated"))


def running_experiments(raw: DataFrame, as_of, status: str = "running",
                        months: int = 3) -> DataFrame:
    """Analysis windows of experiments with ``status`` whose current phase
    started at or after ``as_of`` minus 30 days per month."""
    cutoff = _as_ts(as_of) - F.make_dt_interval(F.lit(30 * months))
    flat = _flatten(raw, as_of)
    return (flat.where((F.col("status") == F.lit(status)) & (F.col("start_ts") >= cutoff))
            .select("experiment_id",
                    F.to_date("start_ts").alias("start_date"),
                    F.to_date("end_ts").alias("end_date"),
                    "tags", "arm_count", "control_key"))


def current_windows(raw: DataFrame, as_of) -> DataFrame:
    """Window of the current (last) phase of every experiment that has one."""
    flat = _flatten(raw, as_of)
    return (flat.where(F.col("start_ts").isNotNull())
            .select("experiment_id",
                    F.to_date("start_ts").alias("start_date"),
                    F.to_date("end_ts").alias("end_date")))


def experiment_phases(raw: DataFrame, as_of) -> DataFrame:
    """One row per phase with its 0-based index, keeping phases that started
    on or after ``as_of`` minus three calendar months."""
    exploded = raw.select(F.col("name").alias("experiment_id"),
                          F.posexplode("phases").alias("phase_idx", "phase"))
    out = exploded.select(
        "experiment_id",
        F.col("phase_idx").cast("int").alias("phase_idx"),
        F.col("phase.name").alias("phase_name"),
        parse_utc(F.col("phase.dateStarted")).alias("start_ts"),
        parse_utc(F.col("phase.dateEnded")).alias("end_ts"),
    )
    cutoff = F.add_months(_as_date(as_of), -3)
    return out.where(F.to_date("start_ts") >= cutoff)


def _phase_columns(phase: Column, index: Column, as_of) -> list[Column]:
    """Name and window of one phase: a missing end is ``as_of`` and a missing
    name is 'Phase k'."""
    name = phase["name"]
    return [F.when(name.isNull() | (name == ""),
                   F.concat(F.lit("Phase "), (index + 1).cast("string")))
            .otherwise(name).alias("phase_name"),
            F.to_date(parse_utc(phase["dateStarted"])).alias("start_date"),
            F.coalesce(F.to_date(parse_utc(phase["dateEnded"])), _as_date(as_of)).alias("end_date")]


def phase_window(raw: DataFrame, phase_idx: int, as_of) -> DataFrame:
    """Window of phase ``phase_idx`` of each experiment (phase 0 when the index
    is out of range)."""
    n = F.size("phases")
    idx = F.when((F.lit(phase_idx) >= 0) & (F.lit(phase_idx) < n), F.lit(phase_idx)) \
        .otherwise(F.lit(0))
    chosen = F.get(F.col("phases"), idx)
    return (raw.where(n > 0)
            .select(F.col("name").alias("experiment_id"), *_phase_columns(chosen, idx, as_of)))


def phase_windows(raw: DataFrame, as_of) -> DataFrame:
    """The window of every phase of every experiment, by its 0-based index,
    with the experiment's listed arms; phases without a valid start are
    dropped."""
    phases = raw.select(F.col("name").alias("experiment_id"),
                        F.filter(F.array_distinct(F.col("variations")["key"]),
                                 lambda k: k.isNotNull()).alias("listed_arms"),
                        F.posexplode("phases").alias("phase_idx", "phase"))
    return (phases.select("experiment_id", F.col("phase_idx").cast("int").alias("phase_idx"),
                          *_phase_columns(F.col("phase"), F.col("phase_idx"), as_of), "listed_arms")
            .where(F.col("start_date").isNotNull()))
