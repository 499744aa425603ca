"""CLI entry point for ``python -m airledger`` and ``spark-submit airledger/__main__.py``."""

from airledger.cli import main

main()
