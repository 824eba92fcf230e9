"""Vendor CSV files read back give the same clean bars as the Parquet tables they were written from."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from legwise.operators.bars import clean_option_bars, clean_spot_bars
from legwise.sources.csv import read_option_bars_csv, read_spot_bars_csv
from legwise.sources.tables import read_table

from .compare import diff


START = dt.datetime(2024, 1, 1)


def _write_files(pdf: pd.DataFrame, folder: str, to_vendor) -> list[tuple[int, int, str]]:
    """One CSV per source file in delivery order; returns (file_id, book_id, uri)."""
    os.makedirs(folder)
    out = []
    for (file_id, book_id), part in pdf.sort_values("ingest_seq").groupby(["file_id", "book_id"]):
        path = f"{folder}/file_{file_id}.csv"
        to_vendor(part).to_csv(path, index=False)
        out.append((int(file_id), int(book_id), "file://" + path))
    return out


def _bar_files(spark, files, kind):
    """Files listed in order of arrival."""
    return spark.createDataFrame([(f, kind, b, p, START + dt.timedelta(hours=i)) for i, (f, b, p) in enumerate(files)],
                                 "file_id bigint, kind string, book_id bigint, file_path string, modified_at timestamp_ntz")


@pytest.mark.parametrize("folder,split_bytes", [("sf0.001", None), ("odd", None), ("sf0.001", "64k")])
def test_option_csv_round_trip(spark, data_root, folder, split_bytes):
    """With small splits every file is read by several tasks; line order must survive."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    if split_bytes:
        spark.conf.set(key, split_bytes)
    try:
        _option_round_trip(spark, data_root, folder)
    finally:
        spark.conf.set(key, before)


def _option_round_trip(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "option_bars")
    books = read_table(spark, f"{data_root}/{folder}", "books")
    scratch = tempfile.mkdtemp(prefix="csv-test-")

    def vendor(p):
        return pd.DataFrame({"Date": p["trade_date"].astype(str), "Ticker": p["ticker"], "Time": p["bar_time"],
                             "Open": p["open"], "High": p["high"], "Low": p["low"], "Close": p["close"],
                             "Call/Put": p["call_put"], "Volume": p["volume"]})

    files = _write_files(raw.toPandas(), f"{scratch}/options", vendor)
    back = read_option_bars_csv(spark, [p for _, _, p in files], _bar_files(spark, files, "options"))
    cols = ["book_id", "trade_date", "ticker", "bar_time", "strike", "option_type", "call_put", "open", "high",
            "low", "close"]
    got = clean_option_bars(back, books).select(*cols).toPandas()
    want = clean_option_bars(raw, books).select(*cols).toPandas()
    assert not diff(got, want)
    # Delivery order is numbered per file.
    assert back.select("file_id", "ingest_seq").distinct().count() == back.count()
    order = back.select("file_id", "ingest_seq", "ticker", "bar_time").toPandas().sort_values(["file_id", "ingest_seq"])
    written = raw.select("file_id", "ingest_seq", "ticker", "bar_time").toPandas().sort_values(["file_id", "ingest_seq"])
    assert order["ticker"].tolist() == written["ticker"].tolist()
    assert order["bar_time"].tolist() == written["bar_time"].tolist()


def test_spot_csv_round_trip(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "spot_bars")
    scratch = tempfile.mkdtemp(prefix="csv-test-")

    def vendor(p):
        return pd.DataFrame({"": p["row_no"], "ts": p["ts"].astype(str), "o": p["open"], "h": p["high"],
                             "l": p["low"], "c": p["close"]})

    files = _write_files(raw.toPandas(), f"{scratch}/spot", vendor)
    back = read_spot_bars_csv(spark, [p for _, _, p in files], _bar_files(spark, files, "spot"))
    got = clean_spot_bars(back).toPandas()
    want = clean_spot_bars(raw).toPandas()
    assert not diff(got, want)
    assert back.where(F.col("row_no").isNull()).count() == 0


def test_spot_csv_without_row_numbers(spark):
    """A spot file whose first column is ``ts`` reads with NULL row numbers."""
    scratch = tempfile.mkdtemp(prefix="csv-test-")
    path = f"{scratch}/spot.csv"
    # Two copies of one minute: the later line is the valid close.
    pd.DataFrame({"ts": ["2024-01-02 09:20:00", "2024-01-02 09:21:00", "2024-01-02 09:20:00"],
                  "o": [1.0, 2.0, 1.0], "h": [1.5, 2.5, 1.5], "l": [0.5, 1.5, 0.5], "c": [1.2, 2.2, 1.3]}
                 ).to_csv(path, index=False)
    back = read_spot_bars_csv(spark, path, _bar_files(spark, [(9, 7, "file://" + path)], "spot"))
    assert back.where(F.col("row_no").isNotNull()).count() == 0
    clean = {r["bar_minute"]: r["underlying_close"] for r in clean_spot_bars(back).collect()}
    assert clean == {"09:20": 1.3, "09:21": 2.2}


def _write_lines(*files):
    scratch = tempfile.mkdtemp(prefix="csv-test-")
    paths = [f"{scratch}/{i}.csv" for i in range(len(files))]
    for path, lines in zip(paths, files):
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
    return paths


HEADER = "Date,Ticker,Time,Open,High,Low,Close,Call/Put"


def test_correction_in_a_later_file_wins(spark):
    """The later file comes first in the listing of paths and has the smaller id."""
    late, early = _write_lines([HEADER, "2024-01-02,A1CE,10:00:59,1,1,1,7,CE"],
                               [HEADER] + ["2024-01-02,A1CE,10:00:59,1,1,1,5,CE"] * 9)
    rows = read_option_bars_csv(spark, [late, early], _bar_files(spark, [(8, 1, early), (3, 1, late)], "options"))
    assert rows.orderBy(F.desc("ingest_seq")).first()["close"] == 7.0
    assert rows.select("ingest_seq").distinct().count() == 10


@pytest.mark.parametrize("second,listed,message", [
    ([HEADER.replace("Open,High,Low,Close", "Close,High,Low,Open"), "2024-01-02,A1CE,10:00:59,1,1,1,7,CE"], 2, "header"),
    ([HEADER, "2024-01-02,A1CE,10:00:59,1,1,1,7,CE"], 1, "not listed in bar_files"),
    ([HEADER, "2024-01-02,A1CE,10:00:59,1,1,1,seven,CE"], 2, "Close is not a number: seven"),
])
def test_files_that_would_lose_data_are_refused(spark, second, listed, message):
    paths = _write_lines([HEADER, "2024-01-02,A1CE,10:00:59,1,1,1,7,CE"], second)
    files = _bar_files(spark, [(i, 1, p) for i, p in enumerate(paths[:listed])], "options")
    with pytest.raises(Exception, match=message):
        read_option_bars_csv(spark, paths, files).collect()
