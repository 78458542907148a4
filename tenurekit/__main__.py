"""Command-line entry point. Run `python -m tenurekit --help`, or pass this file to spark-submit."""

import sys

from tenurekit.cli import main

if __name__ == "__main__":
    sys.exit(main())
