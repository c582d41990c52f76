"""Entry point for ``python -m playtally`` and for ``spark-submit``."""

import sys

from playtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
