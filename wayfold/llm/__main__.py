"""Entry point for corpus jobs: ``python -m wayfold.llm JOB --input tables/ --output results/``."""

import sys

from wayfold.cli import main
from wayfold.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
