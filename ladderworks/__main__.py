"""Entry point for ``python -m ladderworks`` and ``spark-submit``."""

from ladderworks.cli import main

if __name__ == "__main__":
    main()
