"""Entry point for ``python -m mikomi`` and ``spark-submit``."""

import sys

from mikomi.cli import main

if __name__ == "__main__":
    sys.exit(main())
