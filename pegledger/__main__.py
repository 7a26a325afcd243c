"""Entry point for `python -m pegledger` and for spark-submit."""

import sys

from pegledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
