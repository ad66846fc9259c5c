"""Entry point for ``python -m jobsieve`` and spark-submit."""

from jobsieve.cli import main

if __name__ == "__main__":
    main()
