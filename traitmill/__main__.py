"""Entry point for `python -m traitmill` and `spark-submit`."""

from traitmill.cli import main

if __name__ == "__main__":
    main()
