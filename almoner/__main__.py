"""CLI entry point for ``python -m almoner`` and ``spark-submit``."""

import sys

from almoner.cli import main

if __name__ == "__main__":
    sys.exit(main())
