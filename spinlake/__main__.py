"""Entry point for `python -m spinlake` and for `spark-submit`."""

import sys

from spinlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
