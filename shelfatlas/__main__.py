"""Entry point for ``python -m shelfatlas`` and ``spark-submit``."""

from shelfatlas.cli import main

if __name__ == "__main__":
    main()
