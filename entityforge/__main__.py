"""Run with ``python -m entityforge`` or pass this file to spark-submit."""

from entityforge.cli import main

if __name__ == "__main__":
    main()
