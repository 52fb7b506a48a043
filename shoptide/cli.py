"""Run warehouse jobs and reports, and inspect or export warehouse layers."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shoptide import catalog
from shoptide.plans.quality.log_fields import build_field_inventory
from shoptide.plans.quality.partitions import (
    flush_partition_intake,
    start_partition_intake,
)
from shoptide.session import build_session
from shoptide.streaming.export import start_export
from shoptide.streaming.tables import Table
from shoptide.streaming.warehouse import Warehouse, catch_up


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _optional_parameter_names(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is not param.empty]


def _bind_parameters(
    functions: Sequence[Callable], options: argparse.Namespace
) -> dict[Callable, Callable]:
    """Map each function to a partial bound to the ``--set`` parameters it accepts."""
    overrides = dict(options.set)
    known = sorted(
        {name for function in functions for name in _optional_parameter_names(function)}
    )
    if unknown := ", ".join(overrides.keys() - known):
        raise SystemExit(
            f"no parameter is called {unknown}; there are: {', '.join(known)}"
        )
    return {
        function: partial(
            function,
            **{
                n: overrides[n]
                for n in _optional_parameter_names(function)
                if n in overrides
            },
        )
        for function in functions
    }


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(master=options.master),
        options.input,
        options.output,
        options.checkpoint,
        lookups=options.lookups,
        live=options.live,
        trigger_interval=options.every,
        max_files_per_batch=options.max_files,
        max_messages_per_batch=options.max_messages,
    )


def _get_layer_table(warehouse: Warehouse, name: str) -> Table:
    layers = catalog.layers(warehouse)
    if name not in layers:
        raise SystemExit(f"no layer is called {name}; there are: {', '.join(layers)}")
    return layers[name]


def _print_rows(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=40)


def _cmd_list(_options: argparse.Namespace) -> None:
    """List the available jobs, rebuilds and reports."""
    groups = {
        "jobs": catalog.JOBS,
        "rebuilds": catalog.REBUILDS,
        "reports": catalog.REPORTS,
    }
    for title, functions in groups.items():
        print(f"{title}:")
        for name, function in functions.items():
            print(
                f"  {name:30}{inspect.getdoc(function).splitlines()[0].replace('``', '')}"
            )
    print(f"chains of jobs: {', '.join(catalog.CHAINS)}")


def _cmd_run(options: argparse.Namespace) -> None:
    """Run streaming jobs, resuming from their checkpoints."""
    stages = catalog.resolve_stages(options.names)
    jobs = _bind_parameters([job for stage in stages for job in stage], options)
    if options.every:
        # These jobs never terminate, so run them concurrently in a single stage.
        stages = [list(jobs)]
    catch_up(
        _build_warehouse(options), *[[jobs[job] for job in stage] for stage in stages]
    )


def _intake(options: argparse.Namespace) -> None:
    """Merge a topic's partitions by broker timestamp and write the result as job input."""
    warehouse = _build_warehouse(options)
    job = partial(
        start_partition_intake, partitions=options.partitions, topic=options.topic
    )
    catch_up(warehouse, job)
    if options.flush:
        flush_partition_intake(warehouse, options.topic)


def _cmd_rebuild(options: argparse.Namespace) -> None:
    """Refresh a table with a batch job."""
    catalog.REBUILDS[options.name](_build_warehouse(options))


def _cmd_report(options: argparse.Namespace) -> None:
    """Compute a report over the whole input."""
    (report,) = _bind_parameters([catalog.REPORTS[options.name]], options).values()
    report_df = report(build_session(master=options.master), options.input)
    if options.save:
        report_df.write.parquet(options.save)
    else:
        _print_rows(report_df, options)


def _cmd_show(options: argparse.Namespace) -> None:
    """Preview a layer's current rows."""
    _print_rows(
        _get_layer_table(_build_warehouse(options), options.layer)
        .read()
        .filter(options.where),
        options,
    )


def _cmd_totals(options: argparse.Namespace) -> None:
    """Print the daily control totals of a chain's layers, latest day first."""
    totals = catalog.CONTROL_TOTALS[options.chain](_build_warehouse(options))
    _print_rows(totals.orderBy(totals.dt.desc(), "layer"), options)


def _fields(options: argparse.Namespace) -> None:
    """Print the fields found in the stored logs per app version, newest first."""
    inventory = build_field_inventory(_build_warehouse(options))
    _print_rows(
        inventory.orderBy(inventory.first_ts.desc(), "dest", "field_path"), options
    )


def _cmd_export(options: argparse.Namespace) -> None:
    """Incrementally export a layer to Kafka or a database."""
    warehouse = _build_warehouse(options)
    table = _get_layer_table(warehouse, options.layer)
    catch_up(warehouse, partial(start_export, table=table, target=options.to))


_OPTIONS = {
    "--input": dict(
        required=True, help="folder with the input tables, or kafka://host:port"
    ),
    "--output": dict(required=True, help="folder that holds the layers"),
    "--checkpoint": dict(required=True, help="folder for offsets and state"),
    "--lookups": dict(
        help="folder or JDBC URL of the lookup tables; by default the input"
    ),
    "--live": dict(
        action="store_true", help="apply lateness limits and let state expire"
    ),
    "--every": dict(
        metavar="INTERVAL", help="keep running and poll this often: '10 seconds'"
    ),
    "--max-files": dict(
        type=int, help="take at most this many input files into a batch"
    ),
    "--max-messages": dict(
        type=int, help="take at most this many Kafka messages into a batch"
    ),
    "--set": dict(
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of what is run, such as lateness=30",
    ),
    "--partitions": dict(
        type=int, required=True, help="how many partitions the topic has"
    ),
    "--flush": dict(
        action="store_true", help="in the end, land what waits for a quiet partition"
    ),
    "--save": dict(metavar="FOLDER", help="write the rows to a new Parquet folder"),
    "--rows": dict(type=int, default=20, help="how many rows to print"),
    "--where": dict(
        default="true", metavar="SQL", help="print only the rows that meet this"
    ),
    "--to": dict(required=True, help="kafka://host:port, or for a summary a JDBC URL"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptide", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    parser.set_defaults(input="", checkpoint="", lookups=None, live=False)
    parser.set_defaults(every=None, max_files=None, max_messages=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, flags: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag in flags.split():
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    add_command("list", _cmd_list)
    streaming_flags = "--input --output --checkpoint --every --max-files --max-messages"
    add_command(
        "intake", _intake, f"{streaming_flags} --partitions --flush"
    ).add_argument("topic")
    run = add_command("run", _cmd_run, f"{streaming_flags} --lookups --live --set")
    run.add_argument(
        "names", nargs="+", choices=[*catalog.JOBS, *catalog.CHAINS], metavar="JOB"
    )
    rebuild = add_command("rebuild", _cmd_rebuild, "--input --output --lookups")
    rebuild.add_argument("name", choices=catalog.REBUILDS)
    report = add_command("report", _cmd_report, "--input --save --rows --set")
    report.add_argument("name", choices=catalog.REPORTS, metavar="REPORT")
    show = add_command("show", _cmd_show, "--output --where --rows")
    show.add_argument("layer")
    totals = add_command("totals", _cmd_totals, "--output --rows")
    totals.add_argument("chain", choices=catalog.CONTROL_TOTALS)
    add_command("fields", _fields, "--output --rows")
    export = add_command("export", _cmd_export, "--to --output --checkpoint --every")
    export.add_argument("layer")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptide").setLevel(logging.INFO)
    options.action(options)
