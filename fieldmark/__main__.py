"""CLI entry point for ``python -m fieldmark`` and ``spark-submit fieldmark/__main__.py``."""

from fieldmark.cli import main

if __name__ == "__main__":
    main()
