"""Run a job: ``python -m creditloom --help``."""

from creditloom.cli import main

if __name__ == "__main__":
    main()
