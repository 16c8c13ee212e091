"""CLI entry point for ``python -m shelfcast`` and ``spark-submit shelfcast/__main__.py``."""

import sys

from shelfcast.cli import main

sys.exit(main())
