"""Entry point for `python -m belfry` and `spark-submit`."""

import sys

from belfry.cli import main

if __name__ == "__main__":
    sys.exit(main())
