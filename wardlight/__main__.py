"""CLI entry point, run with ``python -m wardlight`` or passed to spark-submit."""

from wardlight.cli import main

if __name__ == "__main__":
    main()
