"""Entry point for ``python -m fleetmart`` and ``spark-submit``."""

from fleetmart.cli import main

if __name__ == "__main__":
    main()
