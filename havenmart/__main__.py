"""Entry point for ``python -m havenmart`` and ``spark-submit``."""

import sys

from havenmart.cli import main

sys.exit(main())
