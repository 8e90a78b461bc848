"""CLI entry point: ``python -m labelmill`` or ``spark-submit labelmill/__main__.py``."""

import sys

from labelmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
