"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee import queries
from matinee.plans import (
    catalog,
    embeddings,
    exports,
    ingest,
    publish,
    release,
    samples,
    serving,
    training,
)
from matinee.session import build_session
from matinee.sources.files import write_table
from matinee.sources.guard import guarded, require_safe_paths
from matinee.sources.tables import Paths, read_table
from matinee.sources.workspace import scope
from matinee.streaming import ingest as file_streams
from matinee.streaming import ratings as rating_streams
from matinee.streaming import requests as request_streams
from matinee.streaming.runner import Stream, watch


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``matinee.queries`` with the signature ``(spark, data_dir)``, keyed by name."""
    module_names = (
        f"{queries.__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


@guarded
def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a query by name and write the result as Parquet, or show the first rows if no output path is given."""
    queries_by_name = find_queries()
    if name not in queries_by_name:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries_by_name))}"
        )
    result_df = queries_by_name[name](spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show()


JOBS = (
    release.run_release,
    run_query,
    ingest.load_tables,
    ingest.ingest_ratings,
    ingest.append_ratings,
    ingest.merge_movies,
    ingest.merge_links,
    ingest.load_vectors,
    ingest.quarantine_lines,
    ingest.report_load,
    catalog.write_catalog,
    catalog.write_profiles,
    catalog.write_genre_index,
    samples.write_training_samples,
    samples.write_split,
    embeddings.train_embeddings,
    embeddings.write_user_vectors,
    embeddings.export_movie_vectors,
    training.train_ranker,
    training.train_factors,
    training.train_classifier,
    serving.write_similar_movies,
    serving.write_recommendations,
    serving.serve_requests,
    serving.score_batches,
    publish.publish_movie_features,
    publish.publish_user_features,
    publish.publish_vectors,
    publish.load_store_vectors,
    exports.export_movie_documents,
    exports.export_movie_pages,
    exports.export_user_documents,
    exports.export_genre_lists,
    exports.export_similar_lists,
    exports.export_recommendation_lists,
    file_streams.follow_rating_files,
    rating_streams.follow_current_ratings,
    rating_streams.follow_user_profiles,
    rating_streams.follow_movie_summary,
    rating_streams.follow_genre_leaderboard,
    rating_streams.follow_monthly_genres,
    rating_streams.follow_top_ratings,
    rating_streams.follow_user_features,
    rating_streams.follow_user_vectors,
    request_streams.follow_score_requests,
    request_streams.follow_foryou_requests,
)


def build_parser(jobs: Sequence[Callable], purpose: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="matinee", description=purpose)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{_to_kebab_case(parameter.name)}", **_argparse_kwargs(parameter)
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    purpose: str = "The data work of a movie recommender.",
) -> None:
    """Run the selected job, then clean up its intermediate tables."""
    options = build_parser(jobs, purpose).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    spark = build_session(f"matinee {_to_kebab_case(options.job.__name__)}")
    require_safe_paths(spark, vars(options))
    with scope(spark):
        parameters = inspect.signature(options.job).parameters
        options.job(
            **{
                name: _resolve_argument(spark, parameter, options)
                for name, parameter in parameters.items()
            }
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    kwargs = {
        "type": annotation if annotation in (int, float) else str,
        "nargs": "+" if annotation == Paths else None,
    }
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    """Resolve a job argument from the parsed options.

    For DataFrame and Stream parameters, the parameter name is the table name and the option value is the input path.
    """
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(options, parameter.name)
    reader = {DataFrame: read_table, Stream: watch}.get(parameter.annotation)
    return reader(spark, parameter.name, value) if reader else value
