"""CLI entry point for ``python -m tripgrid`` and ``spark-submit``."""

import sys

from tripgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
