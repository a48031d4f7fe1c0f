"""Entry point for ``python -m clicksieve`` and for ``spark-submit``."""

from clicksieve.cli import main

if __name__ == "__main__":
    main()
