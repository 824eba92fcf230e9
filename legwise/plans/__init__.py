"""Composite jobs built from the operators: the ledger, statistics, sweeps, runs."""
