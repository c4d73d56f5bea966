"""CLI entry point. Run ``python -m wreckon --help``, or pass this file to ``spark-submit``."""

from wreckon.cli import main

if __name__ == "__main__":
    main()
