"""Reusable DataFrame operators: ranking, pivots, argmax and reshaping."""
