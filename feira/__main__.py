"""CLI entry point for ``python -m feira`` and spark-submit."""

from feira.cli import main

if __name__ == "__main__":
    main()
