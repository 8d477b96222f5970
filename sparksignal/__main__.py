"""Entry point for running a job with ``python -m sparksignal JOB ...`` or ``spark-submit``."""

from sparksignal.cli import main

main()
