"""Entry point for ``python -m skerry`` and ``spark-submit``."""

from skerry.cli import main

if __name__ == "__main__":
    main()
