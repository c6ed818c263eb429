"""Entry point for ``python -m sightcount`` and ``spark-submit``."""

from sightcount.cli import main

if __name__ == "__main__":
    main()
