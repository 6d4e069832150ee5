"""The text jobs on the command line: ``python -m landloom.llm JOB DATA_DIR [options]``."""

from landloom.cli import main
from landloom.jobs import discover_jobs
from landloom.llm import queries

if __name__ == "__main__":
    main(commands=discover_jobs(queries))
