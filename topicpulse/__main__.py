"""Entry point for `python -m topicpulse` and for spark-submit."""

from topicpulse.cli import main

if __name__ == "__main__":
    main()
