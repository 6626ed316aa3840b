"""CLI entry point for the corpus jobs: `python -m creditloom.llm`."""

from creditloom import llm
from creditloom.cli import main

if __name__ == "__main__":
    main(packages=[llm])
