"""Entry point for ``python -m limnery`` and for ``spark-submit``."""

from limnery.cli import main

if __name__ == "__main__":
    main()
