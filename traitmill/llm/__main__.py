"""Entry point for the corpus jobs: `python -m traitmill.llm JOB ...`."""

from traitmill.cli import main
from traitmill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
