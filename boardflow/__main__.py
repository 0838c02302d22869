"""Entry point for `python -m boardflow` and spark-submit."""

from boardflow.cli import main

if __name__ == "__main__":
    main()
