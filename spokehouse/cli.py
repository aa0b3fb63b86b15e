"""The command line: build the warehouse, publish its reports or run a single job."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from spokehouse import catalog
from spokehouse.plans import diff, reporting
from spokehouse.plans.warehouse import TARGETS, Warehouse, build
from spokehouse.runtime import session_builder
from spokehouse.settings import Settings
from spokehouse.sources.feeds import Sources
from spokehouse.sources.outbox import Outbox

EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    return options.command(options)


def _build(options: argparse.Namespace) -> int:
    """Build or refresh the warehouse; exits with 3 if it was built but a data check failed."""
    settings = Settings(
        **{f.name: getattr(options, f.name) for f in dataclasses.fields(Settings)}
    )
    sources, warehouse = _open(options)
    result = build(
        sources,
        warehouse,
        settings,
        full_refresh=options.full_refresh,
        with_updates=options.with_updates,
        run_id=options.run_id,
    )
    result.inventory.show(truncate=False)
    return 0 if result.checks.passed else EXIT_CHECKS_FAILED


def _publish(options: argparse.Namespace) -> int:
    """Write the studies, checks and dashboard feeds from the stored warehouse."""
    sources, warehouse = _open(options)
    reporting.publish(sources, warehouse)
    print(
        *(f"{warehouse.path}/{name}" for name in ("studies", "checks", "dashboard")),
        sep="\n",
    )
    return 0


def _diff(options: argparse.Namespace) -> int:
    """Compare dev with prod as they are stored, and write the rows that differ."""
    spark = session_builder().getOrCreate()
    root = f"{options.output}/warehouse"
    prod = Warehouse(spark, root, "prod")
    dev = Warehouse(spark, root, "dev")
    diff.compare(prod, dev, Outbox(spark, f"{root}/diff")).show(truncate=False)
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run one job and show its first rows; with an output folder, store all of them."""
    spark = session_builder().getOrCreate()
    job = catalog.jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_input = options.sources
    if options.target:
        if "origin" not in parameters or not options.output:
            raise SystemExit("--target is for reports and checks, and needs --output")
        sources, warehouse = _open(options)
        job_input = warehouse.models(sources)
    output_dir = warehouse.path if options.target else options.output
    if "output_dir" in parameters:
        result_df = job(spark, job_input, output_dir=output_dir)
    else:
        result_df = job(spark, job_input)
        if output_dir:
            result_df = Outbox(spark, output_dir).publish(options.job, result_df)
    result_df.show(options.rows)
    return 0


def _list(options: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name:33}{inspect.getdoc(job)}")
    return 0


def _open(options: argparse.Namespace) -> tuple[Sources, Warehouse]:
    spark = session_builder().getOrCreate()
    warehouse = Warehouse(spark, f"{options.output}/warehouse", options.target)
    return Sources(spark, options.sources), warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (_build, _publish, _diff, _run, _list):
        parsers[command] = subparsers.add_parser(
            command.__name__[1:], help=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    for command in (_build, _publish, _run):
        add_arg = parsers[command].add_argument
        add_arg("--sources", required=True, help="the folder that holds the feeds")
        add_arg(
            "--output",
            required=command is not _run,
            help="the folder that tables are stored in",
        )
    for command in (_build, _publish):
        parsers[command].add_argument("--target", choices=TARGETS, default=TARGETS[0])
    parsers[_diff].add_argument(
        "--output", required=True, help="the folder of the warehouse"
    )

    add_arg = parsers[_build].add_argument
    add_arg("--full-refresh", action="store_true", help="reload all months of the fact")
    add_arg(
        "--with-updates", action="store_true", help="apply late and corrected hires"
    )
    add_arg(
        "--run-id", help="a retry under the same id skips the tables that were finished"
    )
    for setting in dataclasses.fields(Settings):
        arg_type = date.fromisoformat if setting.type is date else setting.type
        flag = "--" + setting.name.replace("_", "-")
        add_arg(
            flag, type=arg_type, default=setting.default, help="default: %(default)s"
        )

    add_arg = parsers[_run].add_argument
    add_arg(
        "job",
        choices=catalog.jobs(),
        metavar="JOB",
        help="a name shown by the list command",
    )
    add_arg(
        "--target",
        choices=TARGETS,
        help="read this stored target instead of deriving the models",
    )
    add_arg("--rows", type=int, default=20, help="how many rows to show")
    return parser
