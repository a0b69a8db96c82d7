"""Entry point for the corpus CLI. Run with `python -m tallymill.llm` or via spark-submit."""

from tallymill.cli import get_module_functions, main
from tallymill.llm import commands

if __name__ == "__main__":
    main(commands=get_module_functions(commands))
