"""Entry point for `python -m docforge.llm`, with one subcommand per corpus job."""

from docforge.cli import main
from docforge.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
