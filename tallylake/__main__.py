"""CLI entry point: run `python -m tallylake`, or pass this file to spark-submit."""

from tallylake.cli import main

if __name__ == "__main__":
    main()
