"""The neural ranker: a multi-layer perceptron over movie and user factors (He et al., 2017).

The factor tables grow with the catalog and the user base, so they are always joined. Only the dense layers, whose size
is validated, are serialized into task closures.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc_nulls_last, exp

from matinee import settings
from matinee.kernels.network import Layers, pair_logits
from matinee.operators.search import collect_if_small
from matinee.operators.skew import lookup_join, lookup_join_unsorted, top_n_per_key
from matinee.sources.tables import Tables
from matinee.sources.workspace import materialize

MAX_LAYERS = 16
MAX_LAYER_WEIGHTS = 1 << 20


@dataclass(frozen=True)
class Ranker:
    """Latent factors per ``movie_id`` and ``user_id``, and the dense layers that map a movie-user pair to a logit."""

    movie_factors: DataFrame
    user_factors: DataFrame
    layers: Layers

    @classmethod
    def from_frames(
        cls, movie_factors: DataFrame, user_factors: DataFrame, layers: DataFrame
    ) -> "Ranker":
        """Build a ranker from DataFrames. Raise ``ValueError`` unless layer shapes align and end in one output."""
        return cls(movie_factors, user_factors, _read_layers(layers))

    @classmethod
    def from_tables(cls, tables: Tables) -> "Ranker":
        """Load a ranker from its three tables in a data directory."""
        return cls.from_frames(
            tables["ranker_movies"], tables["ranker_users"], tables["ranker_layers"]
        )

    def check_factors(self) -> None:
        """Raise ``ValueError`` up front, rather than in a task, if factor dimensions don't match the first layer."""
        length_ranges = [
            table.agg(F.min(F.size("factors")), F.max(F.size("factors"))).first()
            for table in (self.movie_factors, self.user_factors)
        ]
        if any(min_length is None for min_length, _ in length_ranges):
            return
        min_length, max_length = (sum(bounds) for bounds in zip(*length_ranges))
        input_dim = len(self.layers[0][0])
        if not min_length == max_length == input_dim:
            raise ValueError(
                f"the first layer takes {input_dim} inputs, but pairs have {min_length} to {max_length} factors"
            )

    def with_logit(
        self,
        pairs: DataFrame,
        skewed_like: DataFrame | None = None,
        per_movie: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``logit`` to rows with a ``user_id`` and a ``movie_id``; null if either has no factors.

        Movies with factors also get their ``per_movie`` columns, which avoids another shuffle of ``pairs``.
        """
        settings.batch_arrow_by_rows(pairs.sparkSession)
        layers = self.layers

        @arrow_udf("double")
        def logit(movie_factors: pa.Array, user_factors: pa.Array) -> pa.Array:
            return pair_logits(layers, movie_factors, user_factors)

        movies = self.movie_factors.withColumnRenamed("factors", "_movie")
        users = self.user_factors.withColumnRenamed("factors", "_user")
        extra_cols = []
        if per_movie is not None:
            movies = movies.join(per_movie, "movie_id", "left")
            extra_cols = per_movie.drop("movie_id").columns
        joined = lookup_join(pairs, movies, "movie_id", skewed_like=skewed_like)
        joined = lookup_join_unsorted(joined, users, "user_id", skewed_like)
        return joined.select(
            *pairs.columns, *extra_cols, logit("_movie", "_user").alias("logit")
        )

    def score(
        self, pairs: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``logit`` and ``score``, the probability of a like."""
        return self.with_logit(pairs, skewed_like).withColumn(
            "score", probability(col("logit"))
        )

    def rerank(self, candidates: DataFrame, size: int) -> DataFrame:
        """Keep each user's top ``size`` candidates by logit, with nulls last and ties broken by ``retrieval_rank``."""
        order = [desc_nulls_last("logit"), "retrieval_rank"]
        candidates = materialize(candidates)
        return top_n_per_key(
            self.with_logit(candidates, skewed_like=candidates),
            ["user_id"],
            order,
            size,
        )


def probability(logit: Column) -> Column:
    """Convert a logit to a probability with the sigmoid function."""
    return 1 / (1 + exp(-logit))


def _read_layers(layers: DataFrame) -> Layers:
    table = collect_if_small(layers, MAX_LAYERS, MAX_LAYER_WEIGHTS)
    if table is None:
        raise ValueError(
            f"a ranker has at most {MAX_LAYERS} layers of {MAX_LAYER_WEIGHTS} weights"
        )
    rows = table.sort_by("layer_no").to_pylist()
    if not rows or rows[-1]["n_out"] != 1:
        raise ValueError("the ranker's last layer must have exactly one output")
    input_dim = rows[0]["n_in"]
    for row in rows:
        if (row["n_in"], len(row["weights"]), len(row["bias"])) != (
            input_dim,
            input_dim * row["n_out"],
            row["n_out"],
        ):
            raise ValueError(
                f"layer {row['layer_no']} does not map {input_dim} inputs to {row['n_out']} outputs"
            )
        input_dim = row["n_out"]
    return [
        (
            np.reshape(row["weights"], (row["n_out"], row["n_in"])).T.copy(),
            np.array(row["bias"]),
        )
        for row in rows
    ]
