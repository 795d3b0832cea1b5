"""Run a job with ``python -m metriclode``."""

from metriclode.cli import main

main()
