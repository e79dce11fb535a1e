"""Entry point for ``python -m zonecast`` and ``spark-submit``."""

import sys

from zonecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
