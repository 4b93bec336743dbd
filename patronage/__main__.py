"""Entry point for ``python -m patronage`` and ``spark-submit``."""

import sys

from patronage.cli import main

if __name__ == "__main__":
    sys.exit(main())
