"""Entry point for ``python -m reqsift`` and for ``spark-submit``."""

from reqsift.cli import main

if __name__ == "__main__":
    main()
