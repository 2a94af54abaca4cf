"""Entry point for `python -m crowdgauge` and for `spark-submit`."""

import sys

from crowdgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
