"""Entry point for ``python -m jamprint`` and ``spark-submit``."""

import sys

from jamprint.cli import main

sys.exit(main())
