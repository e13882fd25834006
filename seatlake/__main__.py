"""Entry point for `python -m seatlake` and for spark-submit."""

import sys

from seatlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
