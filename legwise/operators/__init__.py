"""Table operators of the backtest, each a DataFrame -> DataFrame function."""
