"""Entry point for ``python -m portillon`` and ``spark-submit``."""

import sys

from portillon.cli import main

if __name__ == "__main__":
    sys.exit(main())
