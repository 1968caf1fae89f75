"""Reusable steps: metrics, linear scoring, fitting, tuning, PCA and profiling."""
