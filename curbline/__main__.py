"""CLI entry point for ``python -m curbline``."""

from curbline.cli import main

if __name__ == "__main__":
    main()
