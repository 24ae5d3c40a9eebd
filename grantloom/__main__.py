"""Entry point for `python -m grantloom` and for spark-submit."""

from grantloom.cli import main

if __name__ == "__main__":
    main()
