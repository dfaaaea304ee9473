"""Run one job from the command line.

    python -m paddock standings.driver_standings /data/raw --show 20
    python -m paddock laps.lap_time_stats /data/raw --output /data/out/lap_time_stats
    python -m paddock ingest.load_all_deliveries /data/raw

``<module>.<job>`` names ``paddock.plans.<module>.run_<job>``, called with a
session and the folder of raw tables.  With ``--output`` the result is
written there as Parquet (replacing that folder); otherwise ``--show`` rows
are printed.  Session settings come from ``spark-submit``/``--conf`` as usual
(the web UI is left off); the recommended ones fill in settings that are unset.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from paddock.session import RECOMMENDED_CONF
from paddock.sinks.store import Store


def _job(name: str):
    module_name, _, job = name.partition(".")
    if not job:
        raise SystemExit("name the job as <module>.<job>, for example standings.driver_standings")
    module = importlib.import_module(f"paddock.plans.{module_name}")
    func = getattr(module, f"run_{job}", None)
    if func is None:
        raise SystemExit(f"paddock.plans.{module_name} has no job {job!r}")
    return func


def main(argv=None) -> None:
    """Parse the arguments, run the named job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m paddock", description="Run one paddock job.")
    parser.add_argument("job", help="<module>.<job>, for example standings.driver_standings")
    parser.add_argument("tables", help="folder holding the raw tables (<dataset>.parquet)")
    parser.add_argument("--store", help="folder of the lasting tables that the job writes; without it they go to a new one")
    parser.add_argument("--date", dest="file_date", help="the delivery to load, yyyy-MM-dd")
    parser.add_argument("--source", dest="data_source", help="label of the data's source, stored with each row")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    func = _job(args.job)
    spark = SparkSession.builder.appName(f"paddock {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    options = {"store": args.store and Store(args.store), "file_date": args.file_date, "data_source": args.data_source}
    options = {name: value for name, value in options.items() if value}
    if unknown := options.keys() - inspect.signature(func).parameters.keys():
        raise SystemExit(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = func(spark, args.tables, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
