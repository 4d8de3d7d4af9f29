"""Entry point for ``python -m merchlake`` and for ``spark-submit``."""

from merchlake.cli import main

if __name__ == "__main__":
    main()
