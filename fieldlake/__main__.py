"""CLI entry point for ``python -m fieldlake`` and ``spark-submit``."""

from fieldlake.cli import main

if __name__ == "__main__":
    main()
