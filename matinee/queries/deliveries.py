"""Queries that ingest delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from matinee.operators.catalog import build_catalog
from matinee.operators.embeddings import components_by_kind
from matinee.plans import ingest
from matinee.queries import sql
from matinee.sources.lines import restore_files
from matinee.sources.tables import Tables
from matinee.sources.workspace import new_folder


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected, orphaned and loaded line counts that an initial load of the five feeds would produce."""
    return ingest.report_load(
        spark,
        Tables(spark, data_dir).path("file_lines"),
        new_folder(spark, "load-report"),
    )


LOAD_REPORT_SQL = sql.build_statement("""
    WITH good AS (FROM data_lines WHERE reason IS NULL),
    checked AS (
        SELECT *, reason IS NULL AND CASE feed
                WHEN 'user_vectors' THEN id NOT IN (SELECT id FROM good WHERE feed = 'ratings')
                ELSE if(feed = 'ratings', second_id, id) NOT IN (SELECT id FROM good WHERE feed = 'movies')
            END AS orphan
        FROM data_lines),
    judged AS (SELECT *, reason IS NULL AND (feed = 'ratings' OR NOT orphan) AS loaded FROM checked)
    SELECT feed, count(line_id) AS data_lines, count(reason) AS rejected_lines,
        count(*) FILTER (orphan) AS orphan_lines, count(*) FILTER (loaded) AS loaded_lines,
        loaded_lines - count(DISTINCT (id, if(feed = 'ratings', second_id, 0))) FILTER (loaded) AS repeated_lines
    FROM (SELECT unnest(['movies', 'links', 'ratings', 'movie_vectors', 'user_vectors']) AS feed)
    LEFT JOIN judged USING (feed) GROUP BY feed
""")


def catalog_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of all five feeds into new tables, and return the catalog built from those tables alone."""
    tables = ingest.load_tables(
        spark, Tables(spark, data_dir).path("file_lines"), new_folder(spark, "tables")
    )
    catalog = build_catalog(
        tables["movies"],
        tables["movie_links"],
        tables["ratings"],
        tables["movie_vectors"],
    )
    return catalog.withColumn("vector_length", array_size("emb")).drop(
        "genres", "top_ratings", "emb"
    )


DELIVERED_CATALOG_SQL = sql.build_statement(f"""
    SELECT m.id AS movie_id, if({sql.trim("m.f[2]")} = '', NULL, {sql.strip_title_year("m.f[2]")}) AS title,
        coalesce({sql.year("m.f[2]")}, 0) AS release_year,
        coalesce(rating_count, 0) AS rating_count, coalesce(avg_rating, 0) AS avg_rating,
        nullif({sql.trim("l.f[2]")}, '') AS imdb_id, nullif({sql.trim("l.f[3]")}, '') AS tmdb_id,
        len(v.emb)::INT AS vector_length
    FROM last_lines m
    LEFT JOIN last_lines l ON l.id = m.id AND l.feed = 'links'
    LEFT JOIN last_lines v ON v.id = m.id AND v.feed = 'movie_vectors'
    LEFT JOIN (
        SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM delivered_ratings
        GROUP BY movie_id) r ON r.movie_id = m.id
    WHERE m.feed = 'movies'
""")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their source location and rejection reason, so that the sender can fix them."""
    return ingest.quarantine_lines(
        spark,
        Tables(spark, data_dir).path("file_lines"),
        new_folder(spark, "quarantine"),
    )


BAD_LINES_SQL = sql.build_statement("""
    SELECT line_id, feed, file_name, line_no, line_text, reason FROM data_lines WHERE reason IS NOT NULL
""")


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived rating files to a staging directory and load them into a typed table."""
    staging_dir = new_folder(spark, "rating-files")
    restore_files(Tables(spark, data_dir)["file_lines"], "ratings", staging_dir)
    return ingest.ingest_ratings(spark, staging_dir, new_folder(spark, "rating-log"))


DELIVERED_RATINGS_SQL = sql.build_statement("FROM delivered_ratings")


def append_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered ratings to the rating log and incrementally update the movie statistics."""
    paths = Tables(spark, data_dir).paths("ratings", "file_lines")
    return ingest.append_ratings(spark, *paths, new_folder(spark, "rating-log"))


APPENDED_STATISTICS_SQL = sql.build_statement("""
    SELECT movie_id, count(file_name) AS added_count, count(*) AS rating_count,
        coalesce(avg(rating), 0) AS avg_rating, coalesce(stddev_samp(rating), 0) AS rating_stddev
    FROM (FROM ratings UNION ALL BY NAME FROM delivered_ratings) GROUP BY movie_id
""")


def merge_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered movies into the catalog, keeping the last line for each id."""
    paths = Tables(spark, data_dir).paths("file_lines", "movies")
    return ingest.merge_movies(
        spark, *paths, new_folder(spark, "movies"), new_folder(spark, "quarantine")
    )


MERGED_MOVIES_SQL = sql.build_statement(f"""
    SELECT coalesce(id, movie_id) AS movie_id,
        if(id IS NULL, title, nullif({sql.trim("f[2]")}, '')) AS title,
        if(id IS NULL, genres, if({sql.trim("f[3]")} = '', NULL, f[3])) AS genres,
        if(id IS NULL, 'kept', if(m.movie_id IS NULL, 'inserted', 'updated')) AS action
    FROM movies m FULL JOIN (FROM last_lines WHERE feed = 'movies') ON id = m.movie_id
""")


def merge_link_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered external ids of catalog movies, preserving leading zeros."""
    paths = Tables(spark, data_dir).paths("file_lines", "movie_links", "movies")
    return ingest.merge_links(
        spark, *paths, new_folder(spark, "links"), new_folder(spark, "quarantine")
    )


MERGED_LINKS_SQL = sql.build_statement(f"""
    SELECT coalesce(id, movie_id) AS movie_id,
        if(id IS NULL, imdb_id, nullif({sql.trim("f[2]")}, '')) AS imdb_id,
        if(id IS NULL, tmdb_id, nullif({sql.trim("f[3]")}, '')) AS tmdb_id,
        if(id IS NULL, 'kept', if(l.movie_id IS NULL, 'inserted', 'updated')) AS action
    FROM links l FULL JOIN (FROM last_lines WHERE feed = 'links') ON id = l.movie_id
    WHERE coalesce(id, l.movie_id) IN (SELECT movie_id FROM movies)
""")


def load_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered vectors for known movies and users, and write one table per entity type."""
    paths = Tables(spark, data_dir).paths("file_lines", "movies", "ratings")
    vector_dfs = ingest.load_vectors(
        spark, *paths, new_folder(spark, "vectors"), new_folder(spark, "quarantine")
    )
    return components_by_kind(*vector_dfs)


DELIVERED_VECTORS_SQL = sql.build_statement("""
    SELECT split_part(feed, '_', 1) AS kind, id AS entity_id, unnest(range(len(emb)))::INT AS dim,
        unnest(emb) AS component
    FROM last_lines
    WHERE feed = 'movie_vectors' AND id IN (SELECT movie_id FROM movies)
        OR feed = 'user_vectors' AND id IN (SELECT user_id FROM ratings)
""")
