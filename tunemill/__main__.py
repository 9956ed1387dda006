"""The entry point for `python -m tunemill` and spark-submit."""

import sys

from tunemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
