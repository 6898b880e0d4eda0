"""Operators for orders and their status log: held orders, hold durations and risk."""
