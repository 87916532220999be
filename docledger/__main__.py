"""Entry point for ``python -m docledger`` and ``spark-submit``."""

from docledger.cli import main

if __name__ == "__main__":
    main()
