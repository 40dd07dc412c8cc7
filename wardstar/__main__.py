"""CLI entry point for `python -m wardstar` and `spark-submit`."""

import sys

from wardstar.cli import main

sys.exit(main())
