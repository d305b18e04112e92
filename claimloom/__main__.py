"""Entry point for ``python -m claimloom`` and for spark-submit."""

import sys

from claimloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
