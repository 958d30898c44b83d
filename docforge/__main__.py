"""Entry point for `python -m docforge` and for spark-submit."""

from docforge.cli import main

if __name__ == "__main__":
    main()
