"""CLI entry point for ``python -m tidemill`` and ``spark-submit``."""

from tidemill.cli import main

if __name__ == "__main__":
    main()
