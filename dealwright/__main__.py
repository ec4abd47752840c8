"""Entry point for ``python -m dealwright`` and ``spark-submit``."""

import sys

from dealwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
