"""Entry point for ``python -m starsift.llm`` and ``spark-submit``."""

from starsift.llm.jobs import main

if __name__ == "__main__":
    main()
