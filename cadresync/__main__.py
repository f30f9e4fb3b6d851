"""Entry point for `python -m cadresync` and for `spark-submit`."""

import sys

from cadresync.cli import main

sys.exit(main())
