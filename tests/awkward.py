"""Small test tables covering the edge cases that the jobs must handle. All data is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from matinee.sources.tables import SCHEMAS
from tests.support import write_rows

BIG_ID = 5_000_000_000_007
MOVIE_IDS = [*range(1, 61), BIG_ID, -4]
USER_IDS = [*range(1, 41), BIG_ID, -9]

TITLES = [
    "Alpha (1995)",
    "  Padded  (1984) \t",
    "No Year",
    None,
    "",
    "(2001)",
    "Range (1976-2001)",
    "Inner (1987) Year",
    "Room 12345",
    "Wide (１９９９)",
    "No-break (1999)\u00a0",
    "Next line (1999)\u0085",
    'Quoted "Né 🎬", The \\ (0042)',
    "Two\nLines (1970)",
    "Long " * 600 + "(1960)",
]
GENRES = [
    "Action|Comedy|Drama|War",
    "Drama",
    "drama| Drama|Drama",
    "Action|Action|Thriller",
    None,
    "",
    "||Comedy| |",
    "(unsorted)",
    "Épopée|🎬|￮|Zoo|a/b=c",
    "Adventure|Romance|Animation|Crime|Music|Sport|Drama",
    'Tab\tbed|"Quoted", too',
]

# Input files and payloads that mix valid records with deliberately malformed ones.
EDGE_CASE_FILES = {
    ("ratings", "ratings 1+%41=é.csv"): [
        "userId,movieId,rating,timestamp",
        *(
            "1,1,4.0,100",
            "1,1,4.0,100",
            " 2 ,\t3, 2.5 ,007",
            '"3","4","",5',
            "4,900,,6",
            "5,1,+35E-1,7",
            "6,2,7.25,8",
        ),
        *(
            "",
            "  ",
            "userId,movieId,rating,timestamp",
            "1,2,3",
            "1,2,3,4,5",
            '1,"2,3,4',
            '1,2"x,3,4',
            ' "1",2,3,4',
        ),
        *(
            "12.0,1,3,4",
            "1,,3,4",
            "1234567890123456789,1,3,4",
            "-1,1,3,4",
            "１,1,3,4",
            "1,1,NaN,4",
            "1,1,1e39,4",
        ),
        *(
            "1,1,.5,4",
            "1,1,5.,4",
            "1,1,3f,4",
            "1,1,3,2004-01-01",
            "1,1,3,",
            "1,1,3,4\u0085",
        ),
    ],
    ("ratings", "header-only.csv"): ["userId,movieId,rating,timestamp"],
    ("ratings", "_headless.csv"): ["9,9,1.0,9", "8,8,1.5,8"],
    ("movies", "movies.csv"): [
        "movieId,title,genres",
        *(
            "1,First (1990),Drama",
            '001,"Last, ""Really"" (1991)", Drama|',
            "2,,",
            "3,  ,  ",
            "700,Back\\slash,War",
        ),
        *(
            '701,"' + 'a""b,' * 2000 + '",Long',
            '702,"",""',
            "4,Comma, The,Drama",
            '5,"Open,Drama',
            '6,"a"b,c',
            "x,y,z",
        ),
    ],
    ("links", "links.csv"): [
        "movieId,imdbId,tmdbId",
        *(
            "1,0000001,11",
            "1, 0000002 ,",
            "2,,",
            "58,007,8",
            "700,1,2",
            "999,1,2",
            "3,1",
            ",1,2",
        ),
    ],
    ("movie_vectors", "movies.txt"): [
        *(
            "1:1 2 3",
            " 1 : 0.1 -2.5E-4 ",
            "2:16777217",
            "999:1 2",
            "3:1  2",
            "3:",
            "3:1:2",
            "3 1",
            "x:1",
            "3:1 NaN",
        ),
        *("3:1e39", "3:1\t2", "", "4:" + " ".join(["0.25"] * 3000)),
    ],
    ("user_vectors", "users.txt"): ["1:1 2", "1:oops", f"{BIG_ID}:3", "777:1"],
}
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        "[]",
        " [ ] ",
        "null",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
        "[],[]",
        '[{"userId":1,"movieId":2}] and more',
    ),
    *(
        '{"userId":1,"movieId":2}',
        '[{"userId":1}]',
        '[{"userId":"1","movieId":2}]',
        '[{"userId":1.0,"movieId":2}]',
    ),
    *(
        "[{'userId':1,'movieId':2}]",
        '[{"userId":9223372036854775808,"movieId":2}]',
        '[{"userId":1,"movieId":2}',
    ),
    *(
        '[{"userId":1,"movieId":2},{"userId":null,"movieId":2}]',
        '[{"userid":1,"movieId":2}]',
    ),
    '[ {"movieId": -4, "slot": {"userId": "x"}, "userId": -9} ]',
    '[{"userId":777,"movieId":1},{"userId":1,"movieId":777},{"userId":1,"movieId":1}]',
]
FEATURE_STORE = {
    "mf:1": {
        "releaseYear": " 1995 ",
        "movieGenre1": " Drama",
        "movieGenre2": "",
        "movieRatingCount": "3",
        "x": "y",
    },
    "mf:2": {
        "movieRatingCount": "1234567890",
        "movieAvgRating": "n/a",
        "movieRatingStddev": "1.5E-1",
    },
    "mf:3": {"movieRatingCount": "7", "movieAvgRating": "3.50"},
    "mf:57": {"movieRatingCount": "4", "movieAvgRating": "3.12"},
    "mf:-4": {"releaseYear": "-1"},
    **{
        key: {"releaseYear": "1900"}
        for key in ("MF:5", "mfOld:5", "mf:5:bak", "mf:05", "mf: 5", "mf:+5", "mf:")
    },
    "uf:1": {
        "userRatingCount": "100",
        "userAvgRating": "3.25",
        "userAvgReleaseYear": "1990.5",
        "userGenre5": "War",
    },
    "uf:777": {"other": ""},
    "i2vEmb:1": {"": " 0.5 -1.5E-4 ", "note": "1 2"},
    "i2vEmb:2": {"": "n/a"},
    "i2vEmb:999": {"": "3 4"},
    "i2vEmb:3:bak": {"": "1  2"},
    f"uEmb:{BIG_ID}": {"": "7"},
    "visit:1f": {"": "1"},
}


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(5)
    lines = [
        (*file, line_no, text)
        for file, texts in EDGE_CASE_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    tables = {
        "ratings": _ratings(rng),
        "movies": [
            (key, TITLES[n % len(TITLES)], GENRES[n % len(GENRES)])
            for n, key in enumerate(MOVIE_IDS)
        ],
        "movie_links": [
            (key, rng.choice(["007", " 12\t", "", None]), rng.choice(["5", " "]))
            for key in range(-1, 50)
        ],
        "movie_vectors": _generate_vectors(rng, [*MOVIE_IDS[5:], 1, 2, 900]),
        "user_vectors": _generate_vectors(rng, [*USER_IDS[4:], 1, 777]),
        "ranker_movies": [
            (key, _generate_weights(random.Random(key // 2), 16))
            for key in [1, *MOVIE_IDS[6:], 900]
        ],
        "ranker_users": [
            (key, _generate_weights(rng, 16)) for key in [1, *USER_IDS[8:]]
        ],
        "ranker_layers": _generate_layers(rng),
        "file_lines": [(10 * n, *line) for n, line in enumerate(lines)],
        "store_entries": [
            (key, *entry)
            for key, fields in FEATURE_STORE.items()
            for entry in fields.items()
        ],
        "api_requests": _generate_api_requests(rng),
        "score_requests": _generate_score_requests(rng),
    }
    for name, rows in tables.items():
        write_rows(
            folder / f"{name}.parquet", rng.sample(rows, len(rows)), SCHEMAS[name]
        )


def write_empty_tables(folder: Path) -> None:
    """Write every table with no rows, except for the ranker's three layers."""
    layers = _generate_layers(random.Random(5))
    for name, schema in SCHEMAS.items():
        write_rows(
            folder / f"{name}.parquet",
            layers if name == "ranker_layers" else [],
            schema,
        )


def _ratings(rng: random.Random) -> list[tuple]:
    """Generate skewed ratings with frequent timestamp ties and hundreds of duplicates of one row.

    User 1 and movie 1 are hot keys, each with about a third of the rows.
    """
    rating_values = [None, *(half_stars / 2 for half_stars in range(1, 11)), 4.0, 5.0]
    timestamps = [999_999_998, 999_999_999, 1_000_000_000, 1_009_843_199, 1_009_843_200]
    rows = [
        (
            1 if rng.random() < 1 / 3 else rng.choice(USER_IDS),
            (
                1
                if rng.random() < 1 / 3
                else rng.choice([*range(2, 55), BIG_ID, -4, 900, 901])
            ),
            rng.choice(rating_values),
            (
                rng.choice(timestamps)
                if rng.random() < 0.3
                else rng.randrange(950_000_000, 1_100_000_000)
            ),
        )
        for _ in range(2400)
    ]
    rounding_ties = [
        (50, 56, 3.0, 1),
        (50, 56, 3.5, 2),
        (51, 57, 3.5, 3),
        *[(51, 57, 3.0, 4)] * 3,
    ]
    single_rating_users = [(52, 58, None, 5), (53, 901, 5.0, 6), (54, 55, 0.5, 7)]
    return (
        rows + [(2, 3, 4.5, 1_000_000_000)] * 450 + rounding_ties + single_rating_users
    )


def _generate_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.uniform(-1, 1) for _ in range(10)] for _ in ids]
    chain = [[value + 0.03 * step for value in vectors[-1]] for step in range(1, 5)]
    duplicate = vectors[-2]
    edge_cases = [
        [0.0] * 10,
        [],
        vectors[0][:8],
        vectors[1][:8],
        duplicate,
        duplicate,
        [2 * x for x in duplicate],
    ]
    return list(
        zip(ids, [*edge_cases, *chain, *vectors[len(edge_cases) + len(chain) :]])
    )


def _generate_weights(rng: random.Random, count: int) -> list[float]:
    return [rng.randrange(-128, 129) / 256 for _ in range(count)]


def _generate_layers(rng: random.Random) -> list[tuple]:
    return [
        (
            index,
            32,
            n_out,
            _generate_weights(rng, 32 * n_out),
            _generate_weights(rng, n_out),
        )
        for index, n_out in enumerate((32, 32, 1))
    ]


def _generate_api_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            datetime(2004, 12, 1, 23, 30) + timedelta(minutes=7 * request_id),
            rng.choice(
                ["movie", "user", "genre", "similar", "foryou", "foryou", "Movie", ""]
            ),
            rng.choice([None, 1, 1, 777, *USER_IDS[:12], BIG_ID]),
            rng.choice([None, 1, 1, 900, *MOVIE_IDS[:14], BIG_ID]),
            rng.choice(
                [None, "Drama", "Drama", "drama", " Drama", "", "Western", "🎬"]
            ),
            rng.choice([None, "rating", "releaseYear", "Rating", ""]),
            rng.choice([None, -1, 0, 1, 3, 18, 600, 2**31 - 1]),
        )
        for request_id in range(500)
    ]
    return rows + rows[::7]


def _generate_score_requests(rng: random.Random) -> list[tuple]:
    def generate_payload(pair_count: int) -> str:
        users = rng.choices([1, 1, 2, BIG_ID], k=pair_count)
        return json.dumps(
            [{"userId": user, "movieId": rng.choice(MOVIE_IDS)} for user in users]
        )

    payloads = [*EDGE_CASE_PAYLOADS, *map(generate_payload, (1, 2, 30, 500))]
    return [
        (request_id, datetime(2004, 12, 1), payload)
        for request_id, payload in enumerate(payloads)
    ]
