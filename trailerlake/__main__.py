"""Entry point for `python -m trailerlake` and spark-submit."""

from trailerlake.cli import main

if __name__ == "__main__":
    main()
