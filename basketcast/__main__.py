"""Run a job with ``python -m basketcast`` or ``spark-submit basketcast/__main__.py``."""

from basketcast.cli import main

if __name__ == "__main__":
    main()
