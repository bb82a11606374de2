"""Entry point for ``python -m retrolens`` and ``spark-submit``."""

from retrolens.cli import main

if __name__ == "__main__":
    main()
