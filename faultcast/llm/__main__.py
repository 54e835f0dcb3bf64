"""Run a corpus job from the command line: ``python -m faultcast.llm``."""

from faultcast.cli import main
from faultcast.llm import jobs
from faultcast.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
