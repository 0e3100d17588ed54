"""CLI entry point for ``python -m eventworks`` and ``spark-submit eventworks/__main__.py``."""

from eventworks.cli import main

if __name__ == "__main__":
    main()
