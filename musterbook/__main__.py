"""Entry point for ``python -m musterbook`` and ``spark-submit``."""

from musterbook.cli import main

raise SystemExit(main())
