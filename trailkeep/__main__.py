"""Entry point for ``python -m trailkeep`` and ``spark-submit``."""

import sys

from trailkeep.cli import main

if __name__ == "__main__":
    sys.exit(main())
