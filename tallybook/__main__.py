"""Entry point for ``python -m tallybook`` and ``spark-submit``."""

from tallybook.cli import main

if __name__ == "__main__":
    main()
