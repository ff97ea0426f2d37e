"""Command-line entry point for the corpus jobs: `python -m tallyvault.llm --help`."""

import sys

from tallyvault.cli import main
from tallyvault.llm.jobs import JOBS

sys.exit(main(jobs={job.__name__: job for job in JOBS}))
