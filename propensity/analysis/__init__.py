"""Operators for explaining, comparing, applying and monitoring fitted models."""
