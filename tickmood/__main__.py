"""Entry point for ``python -m tickmood`` and ``spark-submit``."""

import sys

from tickmood.cli import main

if __name__ == "__main__":
    sys.exit(main())
