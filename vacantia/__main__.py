"""CLI entry point for ``python -m vacantia`` and ``spark-submit``."""

from vacantia.cli import main

main()
