"""Path validation that prevents jobs from overwriting their inputs."""

import inspect
from collections.abc import Callable, Iterator, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import input_paths, require_no_overlap
from matinee.sources.tables import RELEASE_TABLES, SCHEMAS, Tables, path_list

# Names of the job parameters that hold output paths.
OUTPUT_ARGUMENTS = ("output", "quarantine")


def require_safe_paths(spark: SparkSession, arguments: Mapping[str, object]) -> None:
    """Raise ``ValueError`` if any of a job's output paths equals, contains or is inside one of its input paths.

    Inputs are identified by parameter name: ``*_path``, ``deliveries``, ``folder``, a table name, or ``*_dir``, which
    expands to every table the directory can contain.
    """
    inputs = [
        path
        for name, value in arguments.items()
        if value is not None
        for path in _resolve_input_paths(spark, name, value)
    ]
    for output in filter(None, map(arguments.get, OUTPUT_ARGUMENTS)):
        require_no_overlap(spark, output, *inputs)


def guarded[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a job to validate its paths before it runs. Its first parameter must be a SparkSession or DataFrame."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        arguments = inspect.signature(job).bind(*args, **kwargs).arguments
        first_arg = next(iter(arguments.values()))
        require_safe_paths(
            (
                first_arg
                if isinstance(first_arg, SparkSession)
                else first_arg.sparkSession
            ),
            arguments,
        )
        return job(*args, **kwargs)

    return wrapper


def _resolve_input_paths(
    spark: SparkSession, name: str, value: object
) -> Iterator[str]:
    if isinstance(value, DataFrame):
        yield from () if value.isStreaming else input_paths(value)
    elif name.endswith("_dir"):
        tables = Tables(spark, value)
        yield from (
            *tables.paths(*SCHEMAS),
            *tables.log_paths,
            *(f"{value}/{table}" for table in RELEASE_TABLES),
        )
    elif name.endswith("_path") or name in ("deliveries", "folder", *SCHEMAS):
        yield from path_list(value)
