"""CLI entry point for corpus queries: ``python -m almoner.llm QUERY DATA_DIR [options]``."""

import sys

from almoner.cli import main
from almoner.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
