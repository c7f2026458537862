"""Entry point for ``python -m tierwise`` and ``spark-submit``."""

from tierwise.cli import main

if __name__ == "__main__":
    main()
