"""Command line: run a report job or an incremental job.

    spark-submit --py-files runway.zip runway/__main__.py top-airports --flights DIR --out DIR [--year 1994] [--k 3]
    python -m runway avg-delay-by-carrier --flights DIR --airlines DIR --out DIR
    python -m runway popular-aircraft-types --flights DIR --airlines DIR --aircrafts DIR --out DIR
    python -m runway load-flights --flights DIR --out DIR
    python -m runway departures-stream --flights DIR --table DIR --checkpoint DIR [--available-now]

Input folders hold raw comma-separated files with one header line each.
"""

from __future__ import annotations

import argparse

from runway.plans import reports, typed_flights
from runway.session import build_session
from runway.sources.files import number_lines
from runway.streaming import incremental

US = "United States"


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runway", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None, help="Spark master; taken from spark-submit when omitted")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, *, airlines=False, aircrafts=False, year=True, k=None, country=False):
        p = sub.add_parser(name)
        p.add_argument("--flights", required=True, help="folder of flight files")
        if airlines:
            p.add_argument("--airlines", required=True, help="folder holding the airline file")
        if aircrafts:
            p.add_argument("--aircrafts", required=True, help="folder holding the aircraft file")
        p.add_argument("--out", required=True, help="report folder; readers take its newest run")
        if year:
            p.add_argument("--year", default="1994")
        if k is not None:
            p.add_argument("--k", type=int, default=k)
        if country:
            p.add_argument("--country", default=US)
        return p

    job("top-airports", k=3)
    job("avg-delay-by-carrier", airlines=True, country=True)
    job("avg-delay-by-name", airlines=True, country=True)
    for name in ("popular-aircraft-types", "popular-aircraft-types-global", "busiest-aircraft"):
        job(name, airlines=True, aircrafts=True, year=False, k=5, country=True)

    job("load-flights", year=False)
    job("publish", airlines=True, aircrafts=True, country=True)

    for name, airlines in (("departures-stream", False), ("delay-stream", True)):
        p = sub.add_parser(name)
        p.add_argument("--flights", required=True)
        if airlines:
            p.add_argument("--airlines", required=True)
            p.add_argument("--country", default=US)
        p.add_argument("--table", required=True, help="result table folder; a snapshot is added after every batch")
        p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
        p.add_argument("--year", default="1994")
        p.add_argument("--max-files-per-trigger", type=int, default=None)
        p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        p.add_argument("--processing-time", default=None, help="trigger interval such as '1 minute'")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"runway-{args.job}")
    if args.job == "top-airports":
        reports.top_airports_report(spark, args.flights, args.out, args.year, args.k)
    elif args.job == "avg-delay-by-carrier":
        reports.avg_delay_by_carrier_report(spark, args.flights, args.airlines, args.out, args.year, args.country)
    elif args.job == "avg-delay-by-name":
        reports.avg_delay_by_name_report(spark, args.flights, args.airlines, args.out, args.year, args.country)
    elif args.job in ("popular-aircraft-types", "popular-aircraft-types-global", "busiest-aircraft"):
        run = {
            "popular-aircraft-types": reports.popular_aircraft_types_report,
            "popular-aircraft-types-global": reports.popular_aircraft_types_global_report,
            "busiest-aircraft": reports.busiest_aircraft_report,
        }[args.job]
        run(spark, args.flights, args.airlines, args.aircrafts, args.out, args.country, args.k)
    elif args.job == "publish":
        reports.publish_reports(
            spark, args.flights, args.airlines, args.aircrafts, args.out, args.year, args.country
        )
    elif args.job == "load-flights":
        lines = number_lines(spark, args.flights, recursiveFileLookup="true")
        typed_flights.load_flight_files(lines, args.out)
    else:
        common = dict(
            year=args.year,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=args.available_now,
            processing_time=args.processing_time,
        )
        if args.job == "departures-stream":
            query = incremental.departures_stream_by_airport(
                spark, args.flights, args.table, args.checkpoint, **common
            )
        else:
            query = incremental.avg_delay_stream_by_carrier(
                spark, args.flights, args.airlines, args.table, args.checkpoint, country=args.country, **common
            )
        query.awaitTermination()


if __name__ == "__main__":
    main()
