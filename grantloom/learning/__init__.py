"""Deterministic models that impute missing values in the exports and discover patterns in them.

Supervised models hold out every id divisible by five from training for use in evaluation.
"""
