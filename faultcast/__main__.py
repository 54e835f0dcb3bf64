"""Entry point for ``python -m faultcast`` and for spark-submit."""

from faultcast.cli import main

if __name__ == "__main__":
    main()
