"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

INPUT_TABLES = ["option_bars", "spot_bars", "books", "scenarios", "bar_files", "bar_deliveries", "saved_runs", "saved_trades"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Comparable plain value: dates as text, decimals as floats, NaN as None."""
    import datetime
    import decimal

    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        return t.strftime("%Y-%m-%d") if t == t.normalize() else t.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return str(a) == str(b)


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
         limit: int = 5) -> list[str]:
    """Differences between two results as readable lines (empty when equal)."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}")
        common = [c for c in spark_pdf.columns if c in ref_pdf.columns]
    else:
        common = list(spark_pdf.columns)
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(ref_pdf)}")
    a, b = _rows(spark_pdf, common), _rows(ref_pdf, common)
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(common, ra, rb) if not _close(x, y, rel, abs_)]
        if bad:
            problems.append(f"{bad}: {ra} vs {rb}")
            if len(problems) >= limit:
                break
    return problems
