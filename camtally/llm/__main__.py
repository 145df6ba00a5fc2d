"""Command-line entry point for the corpus jobs: `python -m camtally.llm JOB --help`."""

from camtally.cli import Commands
from camtally.jobs import discover_jobs
from camtally.llm import jobs

if __name__ == "__main__":
    commands = Commands("camtally.llm")
    commands.add_jobs(discover_jobs(jobs))
    commands.run()
