"""CLI entry point. Run `python -m funnel_analytics --help`, or pass this file to spark-submit."""

from funnel_analytics.cli import main

if __name__ == "__main__":
    main()
