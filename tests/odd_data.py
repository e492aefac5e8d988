"""Generate a small edge-case dataset skewed towards one user, one movie and one text.

All data is synthetic, including the deliberately corrupted lines and messages.
"""

import datetime
import math
import random
from pathlib import Path

from reelrank import schemas
from tests.support import write_table

SCHEMAS = {
    "movie_lines": schemas.LINES,
    "rating_lines": schemas.LINES,
    "tag_lines": schemas.LINES,
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS,
    "movie_tags": schemas.TAGS,
    "app_logs": schemas.LOG_RECORDS,
    "rating_messages": schemas.MESSAGES,
    "recent_lists": schemas.RECENT_LISTS,
    "movie_neighbours": f"mid bigint, recs {schemas.RECS}",
    "movie_factors": schemas.MOVIE_FACTORS,
    "user_factors": schemas.USER_FACTORS,
}

MIDS = [*range(-2, 85), 2**32 + 1, 2**63 - 1, -(2**63)]
UIDS = [*range(-1, 25), 2**32 + 3, 2**63 - 1]
NEW_YEAR_TIMESTAMP = 1_735_689_600

_GENRES = [
    *(
        None,
        "",
        "|",
        " |",
        "|Drama",
        "Drama|",
        "Drama||War",
        "drama|DRAMA",
        "War\tDrama",
    ),
    *(
        "Science Fiction",
        "Sci-Fi",
        "Musical|War",
        "COMÉDIE|Comedy",
        "(no genres listed)",
    ),
    *("Action|Adventure", "Adventure|Action", "TV Movie", "Action War", "War| "),
]
_TAGS = [None, "", " ", "space", "Space", "space ", "a|b", '"q"', "é", "é", "～", "😀"]
_SCORES = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 10.0]
_TIMESTAMPS = [None, 0, -1, -9_999_999_999, 1_703_980_799, 1_704_067_199, 1_704_067_200]
_INVALID_INTEGERS = [
    "",
    "x",
    "7.0",
    "1e3",
    "٣",
    "7 ",
    "7\x7f",
    "7 ",
    "+-7",
    str(2**63),
    "+",
]
_EDGE_CASE_INTEGERS = ["007", "+7", " 7\t", "-0", "\x017\x1f", "0" * 30 + "7"]
_EDGE_CASE_DECIMALS = [
    "4",
    "4.",
    ".5",
    "45e-1",
    "-0.0",
    "0",
    "NaN",
    "4d",
    "0x1p2",
    ".",
    "1e999",
    "1e",
]
_EDGE_CASE_SECONDS = [
    "9999999999",
    "10000000000",
    "-9999999999",
    "00000000001",
    str(-(2**63)),
]


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all twelve tables; any missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(data_dir)


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "movie_lines": _number_lines([generator.movie_line() for _ in range(60)]),
        "rating_lines": _number_lines(
            [generator.record(",", generator.decimal()) for _ in range(500)]
        ),
        "tag_lines": _number_lines(
            [generator.record(",", generator.tag() or "") for _ in range(200)]
        ),
        "movies": [generator.movie(mid) for mid in MIDS[8:] + MIDS[10:20]],
        "ratings": generator.with_repeats([generator.rating() for _ in range(700)]),
        "movie_tags": generator.with_repeats(
            [
                (
                    generator.uid(),
                    generator.mid(),
                    generator.tag(),
                    generator.timestamp(),
                )
                for _ in range(300)
            ]
        ),
        "app_logs": generator.topic(
            lambda now: (generator.choice([None, "", "wéb"]), generator.log_line(now))
        ),
        "rating_messages": generator.topic(lambda now: (generator.message(now),)),
        "recent_lists": [
            (key, generator.entries()) for key in _make_recent_list_keys()
        ],
        "movie_neighbours": [
            (mid, generator.neighbours(mid)) for mid in MIDS[::3] + MIDS[2::3]
        ],
        "movie_factors": list(zip(MIDS[3:], generator.vectors(len(MIDS) - 3))),
        "user_factors": list(zip(UIDS[3:], generator.vectors(len(UIDS) - 3))),
    }


def _number_lines(lines: list[str]) -> list[tuple]:
    return [(3 * index, line) for index, line in enumerate(lines + lines[:5])][::-1]


def _make_recent_list_keys() -> list[str]:
    malformed_keys = [
        "UID:7",
        "uid:07",
        "uid:+7",
        "uid:-0",
        "uid: 7",
        "uid:7:old",
        "uid:",
        "que:7",
        "",
    ]
    return [f"uid:{uid}" for uid in UIDS[::2] + UIDS[1:16:2]] + malformed_keys


class _RandomDataGenerator(random.Random):
    def mostly(self, default, replacements: list, replacement_rate: float = 0.1):
        return (
            self.choice(replacements) if self.random() < replacement_rate else default
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def uid(self) -> int:
        return self.mostly(self.choice(UIDS), [7], 1 / 3)

    def mid(self) -> int:
        return self.mostly(self.choice(MIDS), [30], 1 / 3)

    def tag(self) -> str | None:
        return self.mostly(self.choice(_TAGS), ["classic"], 1 / 3)

    def timestamp(self) -> int | None:
        return self.mostly(
            NEW_YEAR_TIMESTAMP - self.randrange(40) * 1_500_000, _TIMESTAMPS
        )

    def decimal(self) -> str:
        return self.mostly(str(self.randint(1, 10) / 2), _EDGE_CASE_DECIMALS)

    def rating(self) -> tuple:
        score = self.mostly(self.randint(1, 10) / 2, _SCORES)
        return self.uid(), self.mid(), score, self.timestamp()

    def movie(self, mid: int) -> tuple:
        words = [
            f"w{int(self.paretovariate(0.6))}" for _ in range(self.randrange(1, 9))
        ]
        plot = self.mostly(
            " ".join(words), [None, " ", "The  same\tplot", "the PLOT same"], 0.5
        )
        name = self.choice([None, "", "Ridge", 'A "b"', "😀", "～"])
        genres = self.mostly(self.choice(_GENRES), ["Drama"], 1 / 3)
        return mid, name, plot, "90 minutes", None, "", "English", genres, "A|B", "C"

    def movie_line(self) -> str:
        fields = self.movie(self.choice(MIDS[:25]))
        return self.damaged(
            ["" if field is None else str(field) for field in fields], "^"
        )

    def record(
        self, separator: str, score_or_tag: str, epoch_seconds: int | None = None
    ) -> str:
        timestamp = self.mostly(
            str(epoch_seconds or self.timestamp()), _EDGE_CASE_SECONDS, 0.04
        )
        return self.damaged(
            [str(self.uid()), str(self.mid()), score_or_tag, timestamp], separator
        )

    def damaged(self, fields: list[str], separator: str) -> str:
        id_field = self.mostly(fields[0], _INVALID_INTEGERS + _EDGE_CASE_INTEGERS)
        record = [id_field, *fields[1:]]
        variants = [
            [],
            record[:-1],
            [*record, ""],
            [*record, "x", "y"],
            [f"\t{f} " for f in record],
        ]
        return separator.join(self.mostly(record, variants))

    def event(self, now: int) -> str:
        delay = self.mostly(now % 7_200, [86_400, 86_401, -86_400, -86_401, 4_000_000])
        return self.record("|", self.decimal(), now - delay)

    def message(self, now: int) -> bytes | None:
        duplicates = [
            f"7|30|{score}|{NEW_YEAR_TIMESTAMP}".encode()
            for score in ("4", "4.0", "0", "-0.0")
        ]
        malformed = [None, b"7|30|4\xff|5", b"7|30|4|5|\xff\xfe"]
        return self.mostly(self.event(now).encode(), duplicates + malformed)

    def log_line(self, now: int) -> str | None:
        line = f"INFO MOVIE_RATING_PREFIX:{self.event(now)}"
        edge_cases = [
            None,
            "login ok",
            line.lower(),
            line + line,
            f"{line}\nmore",
            f"a\n{line} ",
        ]
        edge_cases += ["MOVIE_RATING_PREFIX:", f"{line} MOVIE_RATING_PREFIX:"]
        return self.mostly(line, edge_cases, 0.3)

    def topic(self, make_payload) -> list[tuple]:
        records = []
        for index in range(400):
            now = NEW_YEAR_TIMESTAMP - 200_000 + index * 1_000
            arrival_time = datetime.datetime.fromtimestamp(
                now + 0.75, datetime.timezone.utc
            )
            records.append((5 * index - 20, *make_payload(now), arrival_time))
        return self.sample(records, len(records))

    def entries(self) -> list[str | None]:
        length = self.choice([0, 1, 5, 20, 35])
        records = (
            self.damaged([str(self.mid()), self.decimal()], ":") for _ in range(length)
        )
        return [self.mostly(record, [None], 0.03) for record in records]

    def neighbours(self, mid: int) -> list[dict]:
        neighbour_ids = self.sample(
            [m for m in MIDS if m != mid], self.mostly(45, [0, 1, 80], 0.3)
        )
        scores = [0.6, 0.7, 0.7, 0.71, 0.8, 0.85, 0.9]
        return [
            {
                "mid": neighbour_id,
                "score": self.mostly(self.choice(scores), [0.95, 1.0], 0.02),
            }
            for neighbour_id in neighbour_ids
        ]

    def vectors(self, count: int) -> list[list | None]:
        centroids = [[self.gauss(0, 1) for _ in range(50)] for _ in range(3)]
        valid_vectors = [
            [round(value + self.gauss(0, 0.7), 2) for value in self.choice(centroids)]
            for _ in range(count)
        ]
        base = valid_vectors[0]
        edge_cases = [
            None,
            [],
            base[:20],
            [0.0] * 50,
            [2 * value for value in base],
            [*base, 1.0],
        ]
        edge_cases += [
            [invalid_value, *base[1:]] for invalid_value in (None, math.nan, -math.inf)
        ]
        selected = (edge_cases + [base] * (count // 3) + valid_vectors)[:count]
        return self.sample(selected, count)
