"""Reusable table operators: quantiles, profiling, features, sampling,
evaluation and the model routines the jobs share."""
