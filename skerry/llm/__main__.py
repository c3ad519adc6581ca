"""Entry point for ``python -m skerry.llm``."""

from skerry.llm.cli import main

if __name__ == "__main__":
    main()
