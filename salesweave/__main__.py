"""CLI entry point for ``python -m salesweave`` and ``spark-submit``."""

import sys

from salesweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
