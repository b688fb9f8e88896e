"""Command-line entry point: ``python -m matinee.llm JOB ...``"""

from matinee.cli import main
from matinee.llm.jobs import JOBS

main(jobs=JOBS, purpose="Preparing text for language-model training.")
