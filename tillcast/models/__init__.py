"""Forecasting models: gradient-boosted trees, small per-store models and an interpretable table of multipliers."""
