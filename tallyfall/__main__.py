"""Entry point for ``python -m tallyfall`` and spark-submit."""

import sys

from tallyfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
