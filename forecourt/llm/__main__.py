"""Run a corpus job from the command line: ``python -m forecourt.llm <job> <data_dir> [options]``."""

from forecourt.cli import main
from forecourt.jobs import discover_jobs
from forecourt.llm import jobs

main(jobs=discover_jobs(jobs))
