"""CLI entry point for ``python -m strata`` and ``spark-submit``."""

import sys

from strata.cli import main

if __name__ == "__main__":
    sys.exit(main())
