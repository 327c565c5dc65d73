"""Entry point for ``python -m fundflow`` and for ``spark-submit``."""

import sys

from fundflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
