"""Entry point for ``python -m ordercast`` and for ``spark-submit``."""

from ordercast.cli import main

if __name__ == "__main__":
    main()
