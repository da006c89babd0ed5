"""Propensity analytics on Spark: predict customer conversion and prioritise whom to call."""
