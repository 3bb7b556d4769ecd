"""Entry point for `python -m shelfrank.llm JOB DATA_DIR`. Accepts the same options as the main CLI."""

from shelfrank.cli import main
from shelfrank.jobs import discover_jobs
from shelfrank.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
