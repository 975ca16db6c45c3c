"""Entry point for running the corpus jobs with ``python -m ticketloom.llm``."""

from ticketloom.cli import discover_jobs, main
from ticketloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
