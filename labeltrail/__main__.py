"""Entry point for ``python -m labeltrail`` and ``spark-submit``."""

from labeltrail.cli import main

if __name__ == "__main__":
    main()
