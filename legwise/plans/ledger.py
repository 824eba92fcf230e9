"""The trade ledger: bars + spot + books + scenarios -> one row per leg.

One lazy plan for every book and every scenario:

1. entry bars (clean bars at the scenarios' entry times only) -> strike ranking
2. clean bars of the held contracts inside the widest scenario session -> exit resolution
3. valuation, running P&L and capital (windows per book and scenario)
4. spot at the entry minute, moneyness, margin and expiry flags

The scenario table is small and broadcast after a row-count check; the
bars are scanned with the session bounds pushed into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.operators.bars import CONTRACT_DAY, clean_option_bars, clean_spot_bars
from legwise.operators.exits import resolve_exits
from legwise.operators.strikes import select_strikes
from legwise.operators.valuation import ledger_columns, leg_context, leg_values, running_pnl
from legwise.session import broadcast_if_small, cut_lineage, rows_at_most
from legwise.sources.tables import MarketTables


@dataclass(frozen=True)
class SessionSpan:
    """Bar times any scenario needs, and whether the dimension tables are small.

    ``books_small`` / ``scenarios_small`` record a row-count check that
    decides whether those tables (and tables derived from them) may be
    broadcast.
    """

    first_entry: str
    last_exit: str
    entry_times: list[str]
    books_small: bool | None = None
    scenarios_small: bool | None = None

    @property
    def entry_minutes(self) -> list[str]:
        return sorted({t[:5] for t in self.entry_times})


def session_span(scenarios: DataFrame, books: DataFrame | None = None) -> SessionSpan:
    """Scenario bounds used to prune bar scans, plus the dimension-table row counts.

    One small job: an aggregate over the scenario table (and a count of the
    books table when given), combined by a union of two one-row results.
    """
    s = scenarios.agg(F.min("entry_time").alias("lo"),
                      F.greatest(F.max("exit_time"), F.max("entry_time")).alias("hi"),
                      F.sort_array(F.collect_set("entry_time")).alias("entries"), F.count("*").alias("n"),
                      F.lit("scenarios").alias("table"))
    parts = s
    if books is not None:
        parts = s.unionByName(books.agg(F.count("*").alias("n")).select(
            F.lit(None).cast("string").alias("lo"), F.lit(None).cast("string").alias("hi"),
            F.lit(None).cast("array<string>").alias("entries"), "n", F.lit("books").alias("table")))
    rows = {r["table"]: r for r in parts.collect()}
    sc = rows["scenarios"]
    small = rows_at_most({k: r["n"] for k, r in rows.items()})
    return SessionSpan(sc["lo"], sc["hi"], list(sc["entries"] or []), small.get("books"), small["scenarios"])


@dataclass(frozen=True)
class LedgerParts:
    """Intermediate tables of one ledger build (all lazy)."""

    legs: DataFrame        # select_strikes output with scenario parameters
    paths: DataFrame       # clean bars of the held contracts
    exits: DataFrame       # legs with stop and exit columns
    values: DataFrame      # exits with values, costs, running P&L
    full: DataFrame        # values with spot context: every internal column
    ledger: DataFrame      # the 27 published columns
    span: SessionSpan      # scenario bounds and size checks used by the build


def held_contract_bars(raw: DataFrame, legs: DataFrame) -> DataFrame:
    """Raw bars of the contract-days some leg holds.

    Exit resolution needs the price path of held contracts only, and every
    copy of a bar shares its contract-day, so keeping these rows before
    de-duplication is exact. The held contract-days are counted (the legs
    are materialised, so this is cheap) and broadcast only when few;
    otherwise a shuffle semi-join partitions the bars on the contract-day,
    which the de-duplication then reuses.
    """
    held = legs.select(*CONTRACT_DAY).distinct()
    return raw.join(broadcast_if_small(held), CONTRACT_DAY, "left_semi")


def build_ledger(t: MarketTables, span: SessionSpan | None = None, clean_bars: DataFrame | None = None,
                 first_copies: bool = False) -> LedgerParts:
    """The ledger of every book and scenario of ``t``.

    With ``first_copies`` it is the ledger as it was before the vendor re-sent
    any bar.

    ``clean_bars`` are already validated and de-duplicated bars (the clean
    store) covering the scenarios' session; with them no bar is shuffled,
    otherwise the raw bars of ``t`` are cleaned on the way.
    """
    span = span or session_span(t.scenarios, t.books)
    session = (span.first_entry, span.last_exit)
    # Strike ranking needs every contract, but only at the entry times: the
    # filter reaches the Parquet scan and only those bars are shuffled.
    if clean_bars is None:
        entry_bars = clean_option_bars(t.option_bars, t.books, session=session, bar_times=span.entry_times,
                                       books_small=span.books_small, first_copies=first_copies)
    else:
        entry_bars = clean_bars.where(F.col("bar_time").isin(span.entry_times))
    spot = clean_spot_bars(t.spot_bars, minutes=span.entry_minutes)
    # Legs are few (at most two per book, scenario and day) and feed the held
    # contracts, the exit keys and the final join, so they are stored once.
    legs = cut_lineage(select_strikes(entry_bars, t.scenarios, span.scenarios_small))
    if clean_bars is None:
        path_bars = clean_option_bars(held_contract_bars(t.option_bars, legs), t.books, session=session,
                                      books_small=span.books_small, first_copies=first_copies)
    else:
        path_bars = held_contract_bars(clean_bars.where(F.col("bar_time").between(*session)), legs)
    exits = resolve_exits(legs, path_bars)
    values = running_pnl(leg_values(exits, t.books, span.books_small))
    full = leg_context(values, spot)
    return LedgerParts(legs, path_bars, exits, values, full, ledger_columns(full), span)


def check_store_covers(manifest: DataFrame, span: SessionSpan) -> None:
    """Fail unless every stored file was cleaned with a session covering ``span``.

    A narrower store lacks bars the scenarios need (entry or exit times
    outside it), which would silently change strikes and exits.
    """
    row = manifest.agg(F.max("cached_entry_time").alias("lo"), F.min("cached_exit_time").alias("hi"),
                       F.count("*").alias("files")).first()
    if not row["files"] or row["lo"] is None or row["lo"] > span.first_entry or row["hi"] < span.last_exit:
        raise ValueError(f"clean store session {row['lo']}..{row['hi']} does not cover "
                         f"{span.first_entry}..{span.last_exit}; rebuild it with that session")


def trade_ledger(t: MarketTables) -> DataFrame:
    return build_ledger(t).ledger
