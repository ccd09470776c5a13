"""CLI entry point for ``python -m stakewatch`` and ``spark-submit``."""

import sys

from stakewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
