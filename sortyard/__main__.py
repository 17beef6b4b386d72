"""CLI entry point for ``python -m sortyard`` and ``spark-submit``."""

from sortyard.cli import main

if __name__ == "__main__":
    main()
