"""Entry point for ``python -m casewatch``."""

from casewatch.cli import main

if __name__ == "__main__":
    main()
