"""CLI entry point for `python -m tablelift` and `spark-submit`."""

import sys

from tablelift.cli import main

if __name__ == "__main__":
    sys.exit(main())
