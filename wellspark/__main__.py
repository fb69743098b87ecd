"""Entry point for ``python -m wellspark`` and ``spark-submit``."""

from wellspark.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
