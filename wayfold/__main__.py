"""Entry point for ``python -m wayfold`` and ``spark-submit``."""

import sys

from wayfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
