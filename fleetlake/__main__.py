"""Entry point for ``python -m fleetlake``."""

import sys

from fleetlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
