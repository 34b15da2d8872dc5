"""CLI entry point. Run ``python -m tastegrid --help``, or pass this file to ``spark-submit``."""

from tastegrid.cli import main

if __name__ == "__main__":
    main()
