"""Entry point for ``python -m orderloom`` and application file for ``spark-submit``."""

import sys

from orderloom.demand.layout import is_up_to_date


def main() -> int:
    """Run one command. A local ``demand-ingest`` with nothing to do exits before importing Spark."""
    match sys.argv[1:]:
        case ["demand-ingest", raw_dir, location] if is_up_to_date(raw_dir, location):
            print("no new day folders")
            return 0

    from orderloom import cli

    return cli.main()


if __name__ == "__main__":
    sys.exit(main())
