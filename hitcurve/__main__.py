"""Entry point for ``python -m hitcurve`` and for ``spark-submit``."""

from hitcurve.cli import main

if __name__ == "__main__":
    main()
