"""Fitted models and their training code.

Spark reduces the training rows to aggregates whose size depends only on the model. Only these
aggregates are collected to the driver, and fitted parameters are embedded in queries as literals.
"""
