"""Predictive models of customer behaviour.

Models that take a ``cutoff`` are trained only on orders before it. Where later orders exist, the
actuals are returned alongside the predictions for evaluation.
"""
