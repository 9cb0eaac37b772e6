"""Entry point for ``python -m screenmart``."""

from screenmart.cli import main

if __name__ == "__main__":
    main()
