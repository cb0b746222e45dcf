"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from splitlens.runtime import build_session, checkpoint_root

RAW_TABLES = ["experiments", "assignments", "first_visits", "active_users", "sessions",
              "purchases", "ad_impressions", "store_notices", "chat_sends", "bot_views",
              "card_shows", "app_actions"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if checkpoint_root(session) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="splitlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                              else str(v))
        elif str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]").astype(str).replace("NaT", None)
    return df


def frame_diff(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order), else a message."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    num = [c for c in got.columns if pd.api.types.is_numeric_dtype(got[c])
           and pd.api.types.is_numeric_dtype(want[c]) and not pd.api.types.is_bool_dtype(got[c])]
    key = [c for c in got.columns if c not in num]
    a = _norm(got).sort_values(key + num, na_position="first").reset_index(drop=True)
    b = _norm(want).sort_values(key + num, na_position="first").reset_index(drop=True)
    for c in key:
        bad = a[c].astype(str) != b[c].astype(str)
        if bad.any():
            i = int(bad.idxmax())
            return f"{c} differs: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    for c in num:
        x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=1e-12) | (np.isnan(x) & np.isnan(y))
        if not ok.all():
            i = int(np.argmin(ok))
            return f"{c} differs: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    return None
