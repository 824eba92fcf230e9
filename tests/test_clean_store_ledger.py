"""Ledgers from the clean store: equal to the raw-bar build, refused on a too-narrow store."""

import pytest
from pyspark.sql import functions as F

from legwise.plans.ledger import build_ledger, check_store_covers, session_span
from legwise.session import new_output_dir
from legwise.sources import clean_store
from legwise.sources.tables import read_market, read_table

from .compare import diff


@pytest.fixture(scope="module")
def market(spark, data_root):
    return read_market(spark, f"{data_root}/sf0.001")


def _store(spark, market, data_root, session):
    store = clean_store.CleanStore(new_output_dir(spark, "store-test"))
    clean_store.ingest_option_bars(spark, market.option_bars, market.books, store,
                                   read_table(spark, f"{data_root}/sf0.001", "bar_files"), session=session)
    return store


def test_store_ledger_equals_raw_ledger(spark, market, data_root):
    span = session_span(market.scenarios, market.books)
    store = _store(spark, market, data_root, (span.first_entry, span.last_exit))
    check_store_covers(clean_store.read_manifest(spark, store), span)
    got = build_ledger(market, span, clean_bars=clean_store.read_clean_option_bars(spark, store)).ledger
    want = build_ledger(market, span).ledger
    assert got.schema.simpleString() == want.schema.simpleString()
    assert not diff(got.toPandas(), want.toPandas())


def test_narrow_store_is_refused(spark, market, data_root):
    span = session_span(market.scenarios, market.books)
    # A store cleaned with a session that ends one minute before the latest exit.
    last = market.scenarios.agg(F.max("exit_time")).first()[0]
    narrow_end = f"{int(last[:2]) - (1 if last[3:5] == '00' else 0):02d}:{(int(last[3:5]) - 1) % 60:02d}:59"
    store = _store(spark, market, data_root, (span.first_entry, narrow_end))
    with pytest.raises(ValueError, match="does not cover"):
        check_store_covers(clean_store.read_manifest(spark, store), span)
