"""Run a corpus job by name: ``python -m reqsift.llm JOB DATA_DIR``."""

from reqsift.cli import get_module_jobs, main
from reqsift.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
