"""CLI entry point for `python -m wirehouse` and `spark-submit`."""

from wirehouse.cli import main

if __name__ == "__main__":
    main()
