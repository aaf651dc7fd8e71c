"""Entry point for ``python -m labelmill`` and ``spark-submit``."""

import sys

from labelmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
