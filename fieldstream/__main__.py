"""Entry point for running the CLI with `python -m fieldstream` or spark-submit."""

from fieldstream.cli import main

if __name__ == "__main__":
    main()
