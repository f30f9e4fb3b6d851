"""Command-line interface: `arguments` defines the parser, and `commands` implements each command."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from cadresync.cli.arguments import build_parser
from cadresync.errors import CadresyncError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cadresync").setLevel(logging.INFO)
    try:
        args.command(args)
    except CadresyncError as error:
        print(f"cadresync: {error}", file=sys.stderr)
        return 1
    return 0
