"""CLI entry point for ``python -m geoevents`` and ``spark-submit``."""

import sys

from geoevents.cli import main

if __name__ == "__main__":
    sys.exit(main())
