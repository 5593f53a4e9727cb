"""Entry point for ``python -m flickfactor`` and for ``spark-submit``."""

from flickfactor.cli import main

if __name__ == "__main__":
    main()
