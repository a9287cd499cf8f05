"""CLI entry point for ``python -m feedlens`` and ``spark-submit feedlens/__main__.py``."""

from feedlens.cli import main

if __name__ == "__main__":
    main()
