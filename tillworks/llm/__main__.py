"""Entry point for `python -m tillworks.llm` and spark-submit."""

from tillworks.cli import main
from tillworks.llm.jobs import PROGRAM

if __name__ == "__main__":
    main(program=PROGRAM)
