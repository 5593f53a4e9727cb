"""Command-line interface with one subcommand per job. Options are derived from the job function's signature."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flickfactor.jobs import (
    collaborative,
    content,
    diverse,
    evaluation,
    hybrid,
    loading,
    maintenance,
    report,
    segmentation,
    training,
    workflow,
)
from flickfactor.option_help import OPTION_HELP
from flickfactor.plans.catalog import all_queries
from flickfactor.session import open_session
from flickfactor.sources.tables import write_table
from flickfactor.streaming import (
    answers,
    current_ratings,
    daily,
    followups,
    ingest,
    online_model,
    sessions,
    trending,
)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables, and optionally save the result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; choose from: {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return result if output_dir is None else write_table(result, output_dir, name)


# These commands print their own report.
REPORTING_COMMANDS = {
    "collaborative": collaborative.run,
    "content": content.run,
    "hybrid": hybrid.run,
    "evaluate": evaluation.run,
    "workflow": workflow.run,
}

COMMANDS = {
    **REPORTING_COMMANDS,
    "diversify": diverse.run,
    "load-ratings": loading.load_ratings,
    "load-movies": loading.load_movies,
    "export": loading.export_rated_movies,
    "merge-ratings": maintenance.merge_ratings,
    "merge-movies": maintenance.merge_movies,
    "refresh-terms": maintenance.refresh_term_index,
    "train": training.train,
    "train-resumably": training.train_resumably,
    "tune": training.tune,
    "fold-in": training.fold_in,
    "add-movies": training.add_new_movies,
    "serve": training.serve,
    "retrain": training.retrain,
    "segment": segmentation.run,
    "stream-ingest": ingest.run,
    "stream-ratings": current_ratings.run,
    "stream-trending": trending.run,
    "stream-genres": daily.genre_volume,
    "stream-error": daily.model_error,
    "stream-sessions": sessions.run,
    "stream-followups": followups.run,
    "stream-answers": answers.run,
    "stream-model": online_model.run,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Each field of a settings dataclass becomes a separate option."""
    parser = argparse.ArgumentParser(
        prog="flickfactor", description="Movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                group = subparser.add_argument_group(parameter.name)
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        group,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    job, job_kwargs = COMMANDS[args["command"]], {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            overrides = {
                field.name: args[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **overrides
            )
        else:
            job_kwargs[parameter.name] = args[parameter.name]
    result = job(open_session(f"flickfactor {args['command']}"), **job_kwargs)
    if args["command"] not in REPORTING_COMMANDS:
        report.preview("Result", result, 20)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(parser, name: str, annotation: type, default: object) -> None:
    """Add a parameter's option, e.g. ``--ratings`` for ``ratings_path`` or ``--selected-id`` for ``selected_id``."""
    flag = "--" + name.removesuffix("_path").removesuffix("_dir").replace("_", "-")
    if annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is typing.Literal:
        option_kwargs = {"choices": typing.get_args(annotation)}
    else:
        value_type = next(iter(typing.get_args(annotation)), annotation)
        option_kwargs = {
            "type": value_type,
            "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
        }
    if default is inspect.Parameter.empty:
        parser.add_argument(
            flag, dest=name, required=True, help=OPTION_HELP[name], **option_kwargs
        )
    else:
        help_text = (
            OPTION_HELP[name]
            if default is None
            else f"{OPTION_HELP[name]} (default: {default})"
        )
        parser.add_argument(
            flag, dest=name, default=default, help=help_text, **option_kwargs
        )
