"""CLI entry point for ``python -m ledgerprep`` and ``spark-submit``."""

from ledgerprep.cli import main

if __name__ == "__main__":
    main()
