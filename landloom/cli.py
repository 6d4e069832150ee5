"""Command-line interface: ``python -m landloom JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from landloom.jobs import COMMANDS
from landloom.plans.inputs import Country
from landloom.session import build_session


def _parse_country(text: str) -> Country:
    name, code = text.rsplit(":", 1)
    return Country(name, code)


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Infer the ``add_argument`` kwargs for an optional job parameter from its default value."""
    default = parameter.default
    if isinstance(default, Country):
        return {"type": _parse_country, "metavar": "NAME:CODE"}
    if isinstance(default, tuple):
        return {"type": float, "nargs": len(default), "help": f"default: {default}"}
    if default is None:
        return {"help": "default: a new folder inside spark.checkpoint.dir"}
    return {"type": type(default), "help": f"default: {default}"}


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landloom", description="Run one Landloom job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in commands.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
        command.add_argument(
            "--explain", action="store_true", help="print the plan of those rows"
        )
        command.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, help="a folder")
            else:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag, default=parameter.default, **_get_argparse_kwargs(parameter)
                )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(commands).parse_args(argv))
    job_name, result_dir, explain, settings = map(
        options.pop, ("job", "result", "explain", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("landloom").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in settings))
    result_df = commands[job_name](spark, **options)
    if explain:
        result_df.explain("formatted")
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(50)
