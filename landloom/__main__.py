"""Entry point for ``python -m landloom`` and for ``spark-submit``."""

from landloom.cli import main

if __name__ == "__main__":
    main()
