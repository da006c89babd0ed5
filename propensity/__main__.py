"""CLI entry point for ``python -m propensity`` and ``spark-submit``."""

import sys

from propensity.cli import main

if __name__ == "__main__":
    sys.exit(main())
