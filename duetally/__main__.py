"""CLI entry point for `python -m duetally` and spark-submit."""

import sys

from duetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
