"""Entry point for ``python -m tallymill``."""

import sys

from tallymill.cli import main

sys.exit(main())
