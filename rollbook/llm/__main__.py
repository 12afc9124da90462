"""Entry point for `python -m rollbook.llm` and for spark-submit."""

from rollbook.llm.cli import main

if __name__ == "__main__":
    main()
