"""Command line: ``python -m ticklake validate <folder> [as_of]``.

Runs every current-table check (none stops the others), prints each verdict and
the tally, and exits with status 1 when the suite fails.
"""

from __future__ import annotations

import sys

from .plans import suites
from .plans.warehouse import Warehouse, default_as_of
from .session import build_session


def validate(folder: str, as_of=None) -> int:
    spark = build_session()
    wh = Warehouse(spark, folder)
    as_of = as_of or default_as_of(spark, folder)
    for r in suites.suite_rows(wh, as_of).collect():
        print(f"{r['status']:5s} {r['check']:14s} {r['table_name'] or '':14s} {r['observed']!s:>10s} {r['detail'] or ''}")
    tally = suites.validate_current(wh, as_of).first()
    print(f"passed {tally.passed}, warned {tally.warned}, failed {tally.failed}, "
          f"orphan tickers {tally.orphan_tickers}: {tally.suite_status}")
    return 1 if tally.suite_status == "FAIL" else 0


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] != "validate":
        print(__doc__.strip())
        return 2
    return validate(argv[1], argv[2] if len(argv) > 2 else None)


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
