"""CLI entry point. Run ``python -m sharechatter``, or pass this file to ``spark-submit``."""

from sharechatter.cli import main

if __name__ == "__main__":
    main()
