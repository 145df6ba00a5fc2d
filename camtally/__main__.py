"""Entry point for `python -m camtally` and for `spark-submit`."""

from camtally.cli import main

if __name__ == "__main__":
    main()
