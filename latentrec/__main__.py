"""Entry point for ``python -m latentrec`` and ``spark-submit``."""

from latentrec.cli import main

main()
