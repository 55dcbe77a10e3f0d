"""CLI entry point. Run with `python -m halfstar` or pass this file to `spark-submit`."""

from halfstar.cli import main

if __name__ == "__main__":
    main()
