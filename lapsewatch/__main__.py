"""Entry point for ``python -m lapsewatch`` and ``spark-submit``."""

import sys

from lapsewatch.cli import main

sys.exit(main())
