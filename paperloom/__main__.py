"""CLI entry point for ``python -m paperloom`` and ``spark-submit``."""

from paperloom.cli import main

if __name__ == "__main__":
    main()
