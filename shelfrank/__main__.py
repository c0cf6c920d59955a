"""CLI entry point. Run ``python -m shelfrank`` or pass this file to ``spark-submit``."""

import sys

from shelfrank.cli import main

sys.exit(main())
