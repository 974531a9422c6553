"""Entry point for ``python -m nightbook`` and ``spark-submit``."""

from nightbook.cli import main

if __name__ == "__main__":
    main()
