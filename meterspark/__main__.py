"""Run a job with ``python -m meterspark``."""

from meterspark.cli import main

if __name__ == "__main__":
    main()
