"""Entry point for ``python -m reelstage``."""

import sys

from reelstage.cli import main

if __name__ == "__main__":
    sys.exit(main())
