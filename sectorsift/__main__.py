"""CLI entry point for ``python -m sectorsift`` and ``spark-submit``."""

from sectorsift.cli import main

if __name__ == "__main__":
    main()
