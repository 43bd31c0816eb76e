"""CLI entry point. Run `python -m chartloom`, or pass this file to `spark-submit`."""

import sys

from chartloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
