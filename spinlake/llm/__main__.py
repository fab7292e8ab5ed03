"""Entry point for `python -m spinlake.llm` and for `spark-submit`."""

import sys

from spinlake.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
