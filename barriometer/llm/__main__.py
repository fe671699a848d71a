"""The command line for corpora: ``python -m barriometer.llm JOB CORPUS``."""

from barriometer.cli import get_module_jobs, main
from barriometer.llm import queries

if __name__ == "__main__":
    main(available=get_module_jobs(queries))
