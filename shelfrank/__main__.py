"""Entry point for ``python -m shelfrank`` and ``spark-submit``."""

import sys

from shelfrank.cli import main

sys.exit(main())
