"""Command-line interface for the corpus jobs: ``python -m limnery.llm JOB DATA_DIR [options]``."""

from limnery import cli
from limnery.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs(jobs))
