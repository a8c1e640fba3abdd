"""Command-line entry point for the corpus jobs."""

import sys

from seismart.cli import main
from seismart.llm.jobs import JOBS

sys.exit(main(jobs=JOBS))
