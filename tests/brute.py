"""Plain pandas versions of the multi-run and streaming rules, row by row,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq

WS = " \t\n\r\x0b\x0c"


def load(sf_dir: str, name: str) -> pd.DataFrame:
    df = pq.read_table(f"{sf_dir}/{name}.parquet").to_pandas()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def clean_status(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else v.strip(WS).lower())


def latest(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(["order_id", "ingested_at"]).groupby("order_id", as_index=False).tail(1)


def cleaned(df: pd.DataFrame, as_of: dt.date) -> dict:
    """order_id -> (customer_id, order_date, order_status) after cleaning."""
    out = {}
    for r in df.itertuples(index=False):
        d = r.order_date if r.order_date is not None and not pd.isna(r.order_date) else as_of
        status = None if r.order_status is None else r.order_status.strip(WS).lower()
        cust = None if pd.isna(r.customer_id) else int(r.customer_id)
        out[int(r.order_id)] = (cust, d, status)
    return out


def stg_orders_two_runs(orders: pd.DataFrame, t1: dt.datetime, as1: dt.date, as2: dt.date) -> dict:
    run1 = cleaned(latest(orders[orders.ingested_at < t1]), as1)
    w = max(v[1] for v in run1.values())
    dated = orders[orders.order_date.notna()]
    fresh = dated[dated.order_date.map(lambda d: d > w)]
    run2 = cleaned(latest(fresh), as2)
    run1.update(run2)
    return run1


def watermark_stream(orders: pd.DataFrame, as_of: dt.date) -> tuple[dict, list]:
    """Daily arrival batches through the strict watermark: (stored, dropped rows)."""
    rows = orders.drop_duplicates(["order_id", "ingested_at"]).copy()
    rows["day"] = rows.ingested_at.dt.date
    stored: dict = {}
    stored_ts: dict = {}
    w = None
    dropped = []
    for day, batch in sorted(rows.groupby("day"), key=lambda x: x[0]):
        ok = batch[batch.order_date.map(lambda d: d is not None and not pd.isna(d) and (w is None or d > w))]
        bad = batch.drop(ok.index)
        for r in bad.itertuples(index=False):
            nulld = r.order_date is None or pd.isna(r.order_date)
            dropped.append((int(r.order_id), None if nulld else r.order_date, r.ingested_at, day, w, "null_date" if nulld else "late"))
        for oid, v in cleaned(latest(ok), as_of).items():
            stored[oid] = v
        if stored:
            w = max(v[1] for v in stored.values())
    return stored, dropped


def hourly_job_cost(jobs: pd.DataFrame) -> dict:
    rows = jobs.drop_duplicates(["job_id"]).sort_values("created_at")
    kept = []
    best = None
    for _, group in rows.groupby("created_at", sort=True):
        for r in group.itertuples(index=False):
            if best is None or r.creation_time >= best - pd.Timedelta(hours=1):
                kept.append(r)
        gmax = group.creation_time.max()
        best = gmax if best is None else max(best, gmax)
    out: dict = {}
    for r in kept:
        if r.model_name is None:
            continue
        key = (r.creation_time.floor("h").to_pydatetime(), r.model_name)
        jobs_n, slot, errs = out.get(key, (0, None, 0))
        s = None if pd.isna(r.slot_time_ms) else int(r.slot_time_ms)
        slot = s if slot is None else (slot if s is None else slot + s)
        out[key] = (jobs_n + 1, slot, errs + (1 if r.status == "error" else 0))
    return out
