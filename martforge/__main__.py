"""``python -m martforge``: see ``martforge.cli``."""

import sys

from martforge.cli import main

sys.exit(main())
