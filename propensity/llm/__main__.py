"""CLI entry point for the corpus jobs: ``python -m propensity.llm JOB DATA_DIR [options]``."""

import sys

from propensity.cli import main
from propensity.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
