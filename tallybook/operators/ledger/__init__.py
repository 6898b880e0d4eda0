"""Operators for the double-entry journal: balances, inter-team debts, audits and forecasts."""
