"""CLI entry point. Run ``python -m meterlake`` or pass this file to ``spark-submit``."""

from meterlake.cli import main

if __name__ == "__main__":
    main()
