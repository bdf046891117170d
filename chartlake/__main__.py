"""Entry point for ``python -m chartlake`` and ``spark-submit``."""

import sys

from chartlake.cli import main

sys.exit(main())
