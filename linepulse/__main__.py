"""Entry point for `python -m linepulse` and for spark-submit."""

import sys

from linepulse.cli import main

sys.exit(main())
