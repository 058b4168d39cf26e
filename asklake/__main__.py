"""CLI entry point for ``python -m asklake`` and spark-submit."""

from asklake.cli import main

if __name__ == "__main__":
    main()
