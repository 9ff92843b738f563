"""Entry point for `python -m stallbook` and spark-submit."""

import sys

from stallbook.cli import main

sys.exit(main())
