"""CLI entry point for both `python -m stridelake` and spark-submit."""

from stridelake.cli import main

raise SystemExit(main())
