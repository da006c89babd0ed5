"""Schema-agnostic and model-agnostic DataFrame transformations."""
