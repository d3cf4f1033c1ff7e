"""Run with ``python -m faultlog --help``."""

from faultlog.cli import main

main()
