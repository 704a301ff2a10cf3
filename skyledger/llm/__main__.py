"""CLI entry point for the jobs in ``queries``: ``python -m skyledger.llm JOB --data DIR [options]``."""

from skyledger.__main__ import main
from skyledger.jobs import get_module_jobs
from skyledger.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
