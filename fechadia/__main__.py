"""Entry point for ``python -m fechadia`` and ``spark-submit``."""

import sys

from fechadia.cli import main

if __name__ == "__main__":
    sys.exit(main())
