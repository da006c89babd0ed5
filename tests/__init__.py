"""Tests for the library."""

import os

# The reference implementation multiplies small matrices, so extra threads only compete with Spark.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
