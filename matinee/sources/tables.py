"""Input table schemas and readers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from matinee.sources.files import is_complete

# A table can span one or more paths, such as a rating log and its incremental deliveries.
Paths = str | Sequence[str]

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "movie_links": "movie_id bigint, imdb_id string, tmdb_id string",
    "movie_vectors": "movie_id bigint, emb array<float>",
    "user_vectors": "user_id bigint, emb array<float>",
    "ranker_movies": "movie_id bigint, factors array<float>",
    "ranker_users": "user_id bigint, factors array<float>",
    "ranker_layers": "layer_no int, n_in int, n_out int, weights array<float>, bias array<float>",
    "file_lines": "line_id bigint, feed string, file_name string, line_no int, line_text string",
    "store_entries": "store_key string, field_name string, field_value string",
    "api_requests": (
        "request_id bigint, received_at timestamp_ntz, route string, user_id bigint, movie_id bigint, "
        "genre string, sort_by string, list_size int"
    ),
    "score_requests": "request_id bigint, received_at timestamp_ntz, payload string",
}

# Additional tables in a release directory, used by downstream jobs: build metadata (the recipe) and derived tables.
RECIPE, CATALOG, PROFILES, RELATED = RELEASE_TABLES = (
    "recipe",
    "catalog",
    "profiles",
    "similar_movies",
)
RECIPE_SCHEMA = (
    "log_paths array<string>, inputs string, seed bigint, stars_only boolean"
)

# RFC 4180 CSV with a header row. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def read_table(spark: SparkSession, name: str, paths: Paths) -> DataFrame:
    """Read table ``name`` from Parquet, or from CSV with a header if all paths end in ``.csv``.

    CSV input is assumed valid, so a malformed row fails the job. Use ``sources.deliveries`` for external files.
    """
    paths = path_list(paths)
    reader = spark.read.schema(SCHEMAS[name])
    if all(path.rstrip("/").endswith(".csv") for path in paths):
        return reader.options(**CSV_OPTIONS, mode="FAILFAST").csv(paths)
    return reader.parquet(*paths)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from any plan."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class Tables:
    """A directory of tables, each stored as a file or subdirectory named ``<name>.parquet``.

    A release does not copy the rating log; its ``recipe`` table records the log's paths.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the named tables."""
        return [self.path(name) for name in names]

    @cached_property
    def is_release(self) -> bool:
        """Whether the directory was written by a release."""
        return is_complete(self.spark, f"{self.folder}/{RECIPE}")

    @cached_property
    def log_paths(self) -> list[str]:
        """The paths that make up the rating log."""
        return (
            self.built(RECIPE).first().log_paths
            if self.is_release
            else [self.path("ratings")]
        )

    def built(self, name: str) -> DataFrame:
        """Read one of the ``RELEASE_TABLES``."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._ratings
            if name == "ratings"
            else read_table(self.spark, name, self.path(name))
        )

    @cached_property
    def _ratings(self) -> DataFrame:
        """The ratings DataFrame, shared so that hot key detection runs only once per job."""
        return read_table(self.spark, "ratings", self.log_paths)
