"""Entry point for ``python -m tickmood.llm`` and spark-submit."""

from tickmood.llm.cli import main

if __name__ == "__main__":
    main()
