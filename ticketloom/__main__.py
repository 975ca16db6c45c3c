"""CLI entry point for ``python -m ticketloom`` and spark-submit."""

from ticketloom.cli import main

if __name__ == "__main__":
    main()
