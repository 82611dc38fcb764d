"""Run one job or report by name: ``python -m hothouse NAME ROOT [--out PATH] [--show N]``.

ROOT is the folder holding the input tables.  The result is written as Parquet
to PATH (overwriting it), or its first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from hothouse.plans import (
    analytics, curation_reports, feed_reports, lake, model_reports, quality_reports, sensor_reports, star_reports,
    stream_reports, withdrawal,
)
from hothouse.session import build_session

MODULES = (lake, analytics, feed_reports, quality_reports, sensor_reports, star_reports, stream_reports,
           model_reports, curation_reports, withdrawal)


def jobs() -> dict:
    """Every public function of the report modules that takes (spark, root) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m hothouse", description=__doc__)
    parser.add_argument("name", choices=sorted(available))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = available[args.name](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
