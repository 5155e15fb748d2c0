"""Entry point for ``python -m eventmill`` and for spark-submit."""

from eventmill.cli import main

main()
