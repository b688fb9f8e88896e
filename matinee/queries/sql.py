"""SQL builders for the DuckDB reference queries that define expected results. They favour readability over speed."""

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
YEAR_SUFFIX_PATTERN = r"\(([0-9]{4})\)$"
CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
USER_ORDER = "ts, movie_id, rating NULLS FIRST"
HOME_GENRES = (
    "('Thriller', 'Action', 'Adventure', 'Romance', 'Animation', 'Comedy', 'Drama')"
)


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing characters in the range U+0000 to U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def strip_title_year(title: str) -> str:
    """Return SQL that trims a title and removes its year suffix."""
    return trim(f"regexp_replace({trim(title)}, '{YEAR_SUFFIX_PATTERN}', '')")


def year(title: str) -> str:
    """Return SQL that extracts a title's year suffix, or null if there is none."""
    return f"TRY_CAST(regexp_extract({trim(title)}, '{YEAR_SUFFIX_PATTERN}', 1) AS INT)"


def parse_digits(text: str, max_digits: int = 18) -> str:
    """Return SQL that parses an unsigned integer of at most ``max_digits`` digits, or null if invalid."""
    return f"CASE WHEN regexp_full_match({trim(text)}, '[0-9]{{1,{max_digits}}}') THEN TRY_CAST({trim(text)} AS BIGINT) END"


def parse_number(text: str) -> str:
    """Return SQL that parses a finite decimal number, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({trim(text)}, '{NUMBER_PATTERN}') AND isfinite(TRY_CAST({trim(text)} AS FLOAT))
        THEN TRY_CAST({trim(text)} AS DOUBLE) END"""


def parse_vector(text: str) -> str:
    """Return SQL that parses a space-separated vector into a float array, or null if invalid."""
    values = f"TRY_CAST(string_split({trim(text)}, ' ') AS FLOAT[])"
    return f"""CASE WHEN regexp_full_match({trim(text)}, '{NUMBER_PATTERN}( {NUMBER_PATTERN})*')
        AND list_bool_and([coalesce(isfinite(x), false) FOR x IN {values}]) THEN {values} END"""


def dot(left: str, right: str) -> str:
    """Return SQL for the dot product in double precision."""
    return f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"


def comparable(left: str, right: str) -> str:
    """Return SQL that checks whether both vectors are non-null, non-zero and of the same dimension."""
    return f"coalesce(len({left}) = len({right}) AND {dot(left, left)} > 0 AND {dot(right, right)} > 0, false)"


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity, or -1 where it is undefined."""
    return f"""CASE WHEN {comparable(left, right)}
        THEN {dot(left, right)} / (sqrt({dot(left, left)}) * sqrt({dot(right, right)})) ELSE -1 END"""


def deviation(value: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, computed from exact sums.

    Floating-point error in ``stddev_samp`` can make a value such as 0.875 round incorrectly.
    """
    count = f"count({value}) {over}"
    total = f"sum({value}) {over}"
    sum_squares = f"sum({value} * {value}) {over}"
    return f"coalesce(sqrt(({count} * {sum_squares} - {total} * {total}) / nullif({count} * ({count} - 1), 0)), 0)"


def favourite_genres(genres: str) -> str:
    """Return SQL that selects the five most frequent genres in a list as ``user_genre1`` to ``user_genre5``."""
    sort_keys = f"[(-len(list_filter({genres}, lambda other: other = name)), name) FOR name IN list_distinct({genres})]"
    return ", ".join(
        f"list_sort({sort_keys})[{rank}][2] AS user_genre{rank}" for rank in range(1, 6)
    )


def with_logit(pairs: str) -> str:
    """Return a subquery that adds the ranker's ``logit`` and ``score`` columns to ``pairs``."""
    hidden_layer_template = (
        "[greatest(0, unit.bias + list_dot_product(unit.weights, {0})) FOR unit IN {1}]"
    )
    return f"""(
        SELECT * EXCLUDE (x0, x1, x2, units0, units1, units2), 1 / (1 + exp(-logit)) AS score
        FROM (SELECT *, if(x0 IS NULL, NULL, units2[1].bias + list_dot_product(units2[1].weights, x2)) AS logit
        FROM (SELECT *, {hidden_layer_template.format("x1", "units1")} AS x2
        FROM (SELECT *, {hidden_layer_template.format("x0", "units0")} AS x1
        FROM (SELECT p.*, n.*, (m.factors || u.factors)::DOUBLE[] AS x0
              FROM {pairs} p
              LEFT JOIN ranker_movies m ON m.movie_id = p.movie_id
              LEFT JOIN ranker_users u ON u.user_id = p.user_id
              JOIN network n ON true)))))"""


def build_samples(ratings: str) -> str:
    """Return a subquery that adds the position, label, movie features and user features to ``ratings``."""
    return f"""(
        SELECT movie_id, user_id, rating, ts, label, release_year,
            genres[1] AS movie_genre1, genres[2] AS movie_genre2, genres[3] AS movie_genre3,
            count(*) OVER movie AS movie_rating_count,
            coalesce(avg(rating) OVER movie, 0) AS movie_avg_rating,
            {deviation("rating", "OVER movie")} AS movie_rating_stddev,
            user_avg_rating, user_rating_stddev, user_avg_release_year, user_release_year_stddev, user_rating_count,
            {favourite_genres("liked_genres")}, position
        FROM (
            SELECT *, row_number() OVER frame AS position,
                coalesce(avg(rating) OVER frame, 0) AS user_avg_rating,
                {deviation("rating", "OVER frame")} AS user_rating_stddev,
                coalesce(floor(avg(release_year) OVER frame), 0)::INT AS user_avg_release_year,
                {deviation("release_year", "OVER frame")} AS user_release_year_stddev,
                count(*) OVER frame AS user_rating_count,
                flatten(list(genres) FILTER (label = 1) OVER frame) AS liked_genres
            FROM (SELECT r.*, coalesce(rating >= 3.5, false)::INT AS label, coalesce(year, 1990) AS release_year, genres
                  FROM {ratings} r LEFT JOIN parsed_movies USING (movie_id))
            WINDOW frame AS (PARTITION BY user_id ORDER BY {USER_ORDER} ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))
        WINDOW movie AS (PARTITION BY movie_id))"""


def field(name: str) -> str:
    """Return a SQL aggregate that extracts the named field's value from a store record."""
    return f"max(field_value) FILTER (field_name = '{name}')"


VIEWS = rf"""
parsed_movies AS (
    SELECT movie_id, {strip_title_year("movies.title")} AS title, {year("movies.title")} AS year,
        [name FOR name IN string_split(coalesce(genres, ''), '|') IF {trim("name")} <> ''] AS genres
    FROM movies),
movie_genres AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM parsed_movies),
movie_statistics AS (
    SELECT movie_id, count(*) AS rating_count, coalesce(avg(rating), 0) AS avg_rating,
        coalesce(stddev_samp(rating), 0) AS rating_stddev, count(*) FILTER (rating >= 3.5) AS like_count
    FROM ratings GROUP BY movie_id),
movie_summary AS (
    SELECT movie_id, title, coalesce(year, 0) AS release_year, genres,
        coalesce(rating_count, 0) AS rating_count, coalesce(avg_rating, 0) AS avg_rating
    FROM parsed_movies LEFT JOIN movie_statistics USING (movie_id)),
links AS (
    SELECT movie_id, nullif({trim("imdb_id")}, '') AS imdb_id, nullif({trim("tmdb_id")}, '') AS tmdb_id
    FROM movie_links),
genre_ranks AS (
    SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id)::INT AS rank, s.*
    FROM movie_genres JOIN movie_summary s USING (movie_id)),
top_ratings AS (
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY rating DESC, ts, user_id)::INT AS rank,
        user_id, rating, ts
    FROM ratings SEMI JOIN movies USING (movie_id) WHERE rating IS NOT NULL QUALIFY rank <= 10),
profiles AS (
    SELECT user_id, count(*) AS rating_count, coalesce(avg(rating), 0) AS avg_rating,
        max(rating) AS highest_rating, min(rating) AS lowest_rating
    FROM ratings GROUP BY user_id),
likes AS (SELECT * FROM ratings WHERE rating >= 3.5),
numbered_likes AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS position FROM likes),
latest_samples AS (FROM {build_samples("ratings")} QUALIFY position = max(position) OVER (PARTITION BY user_id)),
user_components AS (
    SELECT user_id, count(*) AS like_count, dim::INT AS dim,
        sum(if(len(emb) = 10, emb[dim + 1]::DOUBLE, 0)) / count(*) AS component
    FROM (SELECT *, unnest(range(10)) AS dim FROM likes LEFT JOIN movie_vectors USING (movie_id))
    GROUP BY user_id, dim),
fresh_vectors AS (SELECT user_id, like_count, list(component ORDER BY dim) AS emb FROM user_components GROUP BY ALL),
similar_pool AS (
    SELECT movie_id, emb FROM movie_summary LEFT JOIN movie_vectors USING (movie_id)
    ORDER BY avg_rating DESC, movie_id LIMIT 10000),
user_pool AS (
    SELECT movie_id, emb FROM movie_summary LEFT JOIN movie_vectors USING (movie_id)
    ORDER BY avg_rating DESC, movie_id LIMIT 1000),
movie_cosines AS (
    SELECT q.movie_id, p.movie_id AS similar_id, {cosine("q.emb", "p.emb")} AS cosine
    FROM (FROM movie_vectors SEMI JOIN movies USING (movie_id)) q, similar_pool p),
related AS (
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_id)::INT AS rank,
        similar_id, cosine
    FROM movie_cosines QUALIFY rank <= 20),
related_others AS (
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_id)::INT AS rank,
        similar_id, cosine
    FROM movie_cosines WHERE movie_id <> similar_id QUALIFY rank <= 500),
user_cosines AS (
    SELECT user_id, movie_id, {cosine("q.emb", "p.emb")} AS cosine
    FROM (FROM user_vectors SEMI JOIN ratings USING (user_id)) q, user_pool p),
candidates AS (
    SELECT user_id, movie_id,
        row_number() OVER (PARTITION BY user_id ORDER BY cosine DESC, movie_id)::INT AS retrieval_rank, cosine
    FROM user_cosines QUALIFY retrieval_rank <= 500),
layer_units AS (
    SELECT layer_no,
        [{{weights: weights[i * n_in + 1 : (i + 1) * n_in]::DOUBLE[], bias: bias[i + 1]::DOUBLE}}
            FOR i IN range(n_out)] AS units
    FROM ranker_layers),
network AS (
    SELECT layers[1] AS units0, layers[2] AS units1, layers[3] AS units2
    FROM (SELECT list(units ORDER BY layer_no) AS layers FROM layer_units)),
reranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY logit DESC NULLS LAST, retrieval_rank)::INT AS rank
    FROM {with_logit("candidates")}),
requests AS (SELECT DISTINCT * FROM api_requests),
payloads AS (
    SELECT request_id, if(len([p FOR p IN pairs IF p.user_id IS NULL OR p.movie_id IS NULL]) = 0, pairs, NULL) AS pairs
    FROM (
        SELECT request_id,
            [{{user_id: TRY_CAST(regexp_extract(json_extract(e, '$.userId')::VARCHAR, '^-?[0-9]+$') AS BIGINT),
              movie_id: TRY_CAST(regexp_extract(json_extract(e, '$.movieId')::VARCHAR, '^-?[0-9]+$') AS BIGINT)}}
             FOR e IN if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL)] AS pairs
        FROM (SELECT request_id, TRY_CAST(payload AS JSON) AS body FROM score_requests))),
request_pairs AS (
    SELECT request_id, (generate_subscripts(pairs, 1) - 1)::INT AS position, unnest(pairs, recursive := true)
    FROM payloads),
split_lines AS (
    SELECT *, CASE
        WHEN feed LIKE '%vectors' THEN string_split(line_text, ':')
        WHEN regexp_full_match(line_text, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*') THEN
            [if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece)
             FOR piece IN regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN},', 1)]
        END AS f
    FROM file_lines WHERE feed LIKE '%vectors' OR line_no <> 1),
typed_lines AS (
    SELECT *, {parse_digits("f[1]")} AS id, {parse_digits("f[2]")} AS second_id, {parse_number("f[3]")} AS rating, {parse_digits("f[4]")} AS ts,
        {parse_vector("f[2]")} AS emb
    FROM split_lines),
data_lines AS (
    SELECT *, CASE
        WHEN {trim("line_text")} = '' THEN 'blank'
        WHEN len(f) IS DISTINCT FROM if(feed = 'ratings', 4, if(feed LIKE '%vectors', 2, 3)) THEN 'fields'
        WHEN id IS NULL OR feed = 'ratings' AND second_id IS NULL THEN 'id'
        WHEN feed = 'ratings' AND (ts IS NULL OR rating IS NULL AND {trim("f[3]")} <> '') THEN 'value'
        WHEN feed LIKE '%vectors' AND emb IS NULL THEN 'value'
        END AS reason
    FROM typed_lines),
last_lines AS (FROM data_lines WHERE reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY feed, id)),
delivered_ratings AS (
    SELECT file_name, id AS user_id, second_id AS movie_id, rating, ts
    FROM data_lines WHERE feed = 'ratings' AND reason IS NULL),
movie_records AS (
    SELECT store_key, count(*)::INT AS field_count, ({parse_digits(field("releaseYear"), 9)})::INT AS release_year,
        {", ".join(f"nullif({field(f'movieGenre{slot}')}, '') AS movie_genre{slot}" for slot in range(1, 4))},
        {parse_digits(field("movieRatingCount"), 9)} AS movie_rating_count,
        {parse_number(field("movieAvgRating"))} AS movie_avg_rating,
        {parse_number(field("movieRatingStddev"))} AS movie_rating_stddev
    FROM store_entries GROUP BY store_key),
user_records AS (
    SELECT store_key, count(*)::INT AS field_count,
        {parse_number(field("userAvgRating"))} AS user_avg_rating,
        {parse_number(field("userRatingStddev"))} AS user_rating_stddev,
        ({parse_digits(field("userAvgReleaseYear"), 9)})::INT AS user_avg_release_year,
        {parse_number(field("userReleaseYearStddev"))} AS user_release_year_stddev,
        {parse_digits(field("userRatingCount"), 9)} AS user_rating_count,
        {", ".join(f"nullif({field(f'userGenre{slot}')}, '') AS user_genre{slot}" for slot in range(1, 6))}
    FROM store_entries GROUP BY store_key)
"""


def build_statement(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs in ``VIEWS`` to ``query``."""
    return f"WITH {VIEWS} FROM ({query})"
