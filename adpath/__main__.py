"""Run any report over a folder of tables.

    python -m adpath list
    python -m adpath REPORT DATA_DIR [OUTPUT] [--csv]

Without OUTPUT the first rows are printed; with it the whole report is
written as Parquet (or as CSV files with ``--csv``), replacing OUTPUT.
"""

import inspect
import sys

from pyspark.sql import SparkSession

from adpath.plans import campaigns, insights, journeys, ledger, quality, reports, steps
from adpath.sources.csv import write_csv

_MODULES = (steps, reports, quality, insights, journeys, ledger, campaigns)


def available_reports() -> dict:
    """Every ``(spark, data_dir)`` function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                    found[name] = function
    return found


def main(argv: list[str]) -> int:
    found = available_reports()
    if argv[:1] == ["list"]:
        for name in sorted(found):
            print(f"{name}: {(found[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    as_csv = "--csv" in argv
    args = [a for a in argv if a != "--csv"]
    if len(args) not in (2, 3) or args[0] not in found:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"adpath-{args[0]}").getOrCreate()
    result = found[args[0]](spark, args[1])
    if len(args) == 2:
        result.show(20, truncate=False)
    elif as_csv:
        write_csv(result, args[2], single_file=False)
    else:
        result.write.mode("overwrite").parquet(args[2])
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
