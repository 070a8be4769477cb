"""CLI entry point for ``python -m relaylens`` and ``spark-submit``."""

from relaylens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
