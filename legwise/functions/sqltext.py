"""Text helpers for the DuckDB reference SQL kept beside the queries.

They expand to the same arithmetic the Spark expressions use, so a
reference query and its Spark job round the same doubles the same way.
"""


def r2(x: str) -> str:
    """Half-even rounding to 2 places on the scaled double."""
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0::DOUBLE)"


def r4(x: str) -> str:
    return f"(round_even(({x}) * 10000, 0) / 10000 + 0.0::DOUBLE)"


def cents(x: str) -> str:
    """A two-decimal money value as whole cents."""
    return f"CAST(round_even(({x}) * 100, 0) AS BIGINT)"


def from_cents(x: str) -> str:
    return f"(CAST(({x}) AS DOUBLE) / 100)"


def no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
