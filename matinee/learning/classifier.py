"""Like prediction from the sample features only, with no leakage of test ratings into the features or the model."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, get, lag, lit

from matinee.functions.aggregates import array_to_columns
from matinee.functions.ratings import LIKE_THRESHOLD, USER_ORDER
from matinee.operators.features import (
    DEFAULT_YEAR,
    MOVIE_GENRES,
    MOVIE_STATISTIC_NAMES,
    SAMPLE_COLUMNS,
    USER_FEATURES,
    USER_GENRES,
    parse_movie_attributes,
    compute_trailing_features,
    with_movie_columns,
)
from matinee.operators.profiles import get_known_users
from matinee.operators.sampling import train_and_test, with_label
from matinee.operators.skew import (
    LookbackWindow,
    lookup_join,
    union_all,
    with_row_number,
)
from matinee.operators.statistics import aggregate_rating_totals, with_statistics
from matinee.sources.workspace import materialize

# Sentinel timestamp that sorts after every rating.
MAX_TIMESTAMP = 2**63 - 1

_MOVIE_GENRES = f"array({', '.join(MOVIE_GENRES)})"

# Regression features derived from the sample columns. Means based on few ratings are shrunk toward the like threshold.
FEATURE_EXPRESSIONS = {
    "movie_appeal": f"(movie_avg_rating - {LIKE_THRESHOLD}) * movie_rating_count / (movie_rating_count + 3)",
    "user_leniency": f"(user_avg_rating - {LIKE_THRESHOLD}) * user_rating_count / (user_rating_count + 3)",
    "movie_fame": "ln(1 + movie_rating_count)",
    "user_experience": "ln(1 + user_rating_count)",
    "movie_spread": "movie_rating_stddev",
    "user_spread": "user_rating_stddev",
    "movie_newness": f"release_year - {DEFAULT_YEAR}",
    "year_gap": "sign(user_rating_count) * abs(release_year - user_avg_release_year) / (user_release_year_stddev + 5)",
    **{
        f"has_{name}": f"int(coalesce(array_contains({_MOVIE_GENRES}, {name}), false))"
        for name in USER_GENRES
    },
}


def build_train_test_samples(
    split_ratings: DataFrame, movies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build training and test samples from ratings with a ``split`` column, using only training rows for features.

    Movie statistics for training rows are leave-one-out, so training features resemble those seen at inference time.
    A test row gets the user features that a training row at the same position would have.
    """
    lookback = LookbackWindow("user_id", [*USER_ORDER, "split"], 1)
    follows_test = lag("split", 1, "train").over(lookback.window) == "test"
    ordered = lookback.merge(
        lookback.arrange(lookback.split(split_ratings)).withColumn(
            "follows_test", follows_test
        )
    )
    train, test = train_and_test(
        materialize(ordered.withColumnRenamed("position", "place"))
    )
    per_movie = (
        aggregate_rating_totals(train, "movie_id")
        .drop("like_count")
        .join(parse_movie_attributes(movies), "movie_id", "full")
    )
    per_movie = materialize(
        per_movie.withColumns(array_to_columns(col("genres"), MOVIE_GENRES))
    )

    # One sentinel row per user, with no movie, captures the user's features after their last training row.
    sentinels = get_known_users(test).withColumns(
        {"ts": lit(MAX_TIMESTAMP), "follows_test": lit(True)}
    )
    order = [*USER_ORDER, desc("follows_test")]
    features = compute_trailing_features(
        union_all([train.drop("place"), sentinels]), per_movie, order=order
    )
    features = materialize(
        _build_samples(_exclude_own_rating(features), "position", "follows_test")
    )

    # A test row's overall position minus its position among test rows is the number of preceding training rows.
    ranked_test = with_row_number(
        test.drop("follows_test"), ["user_id"], ["place"], "test_place"
    )
    ranked_test = ranked_test.withColumn(
        "position", col("place") - col("test_place") + 1
    )
    user_features = features.filter("follows_test").select(
        "user_id", "position", *USER_FEATURES
    )
    test_rows = with_movie_columns(
        lookup_join(ranked_test, user_features, "user_id", "position"),
        per_movie,
        skewed_like=test,
    )
    return features.filter(col("movie_id").isNotNull()).drop(
        "position", "follows_test"
    ), _build_samples(test_rows)


def fit_classifier(samples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the raw sample columns. The pipeline includes the feature transformations."""
    if samples.isEmpty():
        raise ValueError("there are no samples to learn from")
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in FEATURE_EXPRESSIONS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
        LogisticRegression(maxIter=30, tol=1e-4, regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(samples)


def with_score(samples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of a like."""
    score = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return model.transform(samples).select(*samples.columns, score.alias("score"))


def _exclude_own_rating(df: DataFrame) -> DataFrame:
    own_rating = coalesce("rating", lit(0.0))
    return df.withColumns(
        {
            "rating_count": col("rating_count") - 1,
            "score_count": col("score_count") - col("rating").isNotNull().cast("int"),
            "score_sum": col("score_sum") - own_rating,
            "score_squares": col("score_squares") - own_rating * own_rating,
        }
    )


def _build_samples(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive movie statistics from the rating totals, add the label, and select the sample and extra columns."""
    df = with_statistics(df.fillna({"rating_count": 0})).withColumnsRenamed(
        MOVIE_STATISTIC_NAMES
    )
    return with_label(df).select(*SAMPLE_COLUMNS, *extra_cols)
