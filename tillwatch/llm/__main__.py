"""Entry point for `python -m tillwatch.llm` and for `spark-submit`."""

from tillwatch.llm.commands import main

if __name__ == "__main__":
    main()
