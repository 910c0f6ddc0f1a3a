"""CLI entry point for `python -m tripworks` and `spark-submit`."""

import sys

from tripworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
