"""Entry point for ``python -m solvara`` and for ``spark-submit``."""

import sys

from solvara.cli import main

if __name__ == "__main__":
    sys.exit(main())
