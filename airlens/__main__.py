"""Entry point for ``python -m airlens`` and ``spark-submit``."""

from airlens.cli import main

if __name__ == "__main__":
    main()
