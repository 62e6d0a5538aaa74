"""Command-line entry point for the corpus jobs: ``python -m labeltrail.llm JOB SOURCE``."""

from labeltrail.cli import main
from labeltrail.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
