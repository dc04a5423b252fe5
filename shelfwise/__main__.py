"""Entry point for ``python -m shelfwise``."""

import sys

from shelfwise.cli import main

sys.exit(main())
