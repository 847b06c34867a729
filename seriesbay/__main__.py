"""Command line: run one warehouse job over a table folder.

    python -m seriesbay <job> <tables_dir> [--as-of DATE] [--series ID] [--files FOLDER] [--show N] [--write PATH] [--master local[8]]

``--show`` prints the first N rows; ``--write`` saves the whole result as Parquet (to a path
that must not exist). Jobs that judge age use today's date (UTC) unless ``--as-of`` gives another;
``--series`` picks the series to look up or validate; ``--files`` is the folder of landed response files
that ``landed_files_refresh`` reads. ``validate_series`` exits with status 1 when any series is not ok.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from seriesbay.operators.quality import SeriesValidationError, raise_if_not_ok
from seriesbay.plans import catalog, feeds, loads, refresh, reports
from seriesbay.session import build_session
from seriesbay.streaming import observations, payloads


def jobs() -> dict:
    """Every job by name."""
    found = {}
    for module in (reports, loads, catalog, feeds, refresh, observations, payloads):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns_frame = getattr(fn, "__annotations__", {}).get("return") == "DataFrame"
                if code and code.co_varnames[:2] == ("spark", "tables_dir") and returns_frame:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m seriesbay", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    parser.add_argument("--series")
    parser.add_argument("--files")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    given = {"as_of": args.as_of, "series_id": args.series, "landing_dir": args.files}
    parameters = inspect.signature(available[args.job]).parameters
    chosen = {name: value for name, value in given.items() if value is not None and name in parameters}
    if args.job == "landed_files_refresh" and not args.files:
        parser.error("landed_files_refresh needs --files")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir, **chosen)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if args.job == "validate_series":
        try:
            raise_if_not_ok(result)
        except SeriesValidationError as err:
            print(err, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
