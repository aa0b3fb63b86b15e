"""CLI entry point for ``python -m spokehouse`` and ``spark-submit``."""

import sys

from spokehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
