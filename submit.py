"""Entry point for ``spark-submit``, which cannot run a package by name."""

from sluiceway.cli import main

if __name__ == "__main__":
    main()
