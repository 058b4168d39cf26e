"""CLI entry point for running a corpus job with ``python -m asklake.llm``."""

from asklake.cli import main
from asklake.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="asklake.llm")
