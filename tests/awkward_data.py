"""Generators for small input tables that consist mostly of edge cases.

All names, texts, payloads and log records are synthetic. Malformed records are intentional.
"""

import base64
import pickle
import random
from datetime import UTC, datetime, timedelta

import numpy as np

START = datetime(2024, 3, 1, tzinfo=UTC)
HEADER = "\tindex\tID\tGENRE"
CORPORA = [("train", "pos"), ("train", "neg"), ("test", "pos"), ("test", "neg")]
GENRES = ["Farce", "Chiller", "Space-Saga", "Panel Debates", "Burlesque", "farce", "NA"]
ENTITIES = [
    "movie",
    " movie",
    "movie ",
    "",
    " ",
    "ghost",
    "wolf",
    "old house",
    "plot",
    "z" * 300,
]
ENTITIES += [f"{consonant}{vowel}on" for consonant in "bdk" for vowel in "aeiou"]
NAMES = ENTITIES + [
    "Movies",
    "WOLVES",
    "Sci-Fi 2",
    "1979",
    "Café",
    "mice",
    " mice",
    "ドウ",
    None,
]
SCORES = [
    "-1",
    "-0.6",
    "-0.3",
    "0",
    "0.3",
    "0.5",
    "5e-1",
    " 0.9 ",
    "1",
    "",
    "n/a",
    "NaN",
    None,
]
MAGNITUDES = ["0", "0.5", "1", "1", "2", "3", "5", "12", "0,5", "Infinity", None]
SENTIMENTS = [
    -5.5,
    -5,
    -4.5,
    -1,
    -0.5,
    -0.3,
    -1e-17,
    -0.0,
    0,
    0.3,
    0.3,
    0.5,
    0.9,
    2,
    5,
    5.01,
]
WORDS = [
    "good",
    "Dreadful",
    "superb",
    "ghost",
    "stories",
    "caf\xe9teria",
    "a",
    "<br />",
    "12",
    "🎬",
]
SEPARATORS = [" ", " ", " ", "  ", ". ", "!?", "\n", "\r\n", "\r", "\t", "\xa0", " "]


def base64_payload(names: list[str], protocol: int = 3) -> str:
    return str(base64.b64encode(pickle_names(names, protocol)))


def escaped_payload(names: list[str], protocol: int = 2) -> str:
    """Return the pickle as a single-quoted bytes literal, even if an apostrophe makes repr use double quotes."""
    return f"b'{str(pickle_names(names, protocol))[2:-1]}'"


def pickle_names(names: list[str], protocol: int) -> bytes:
    """Pickle the names as distinct objects so that duplicates are not written as memo references."""
    return pickle.dumps([name.encode().decode() for name in names], protocol)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    files = _generate_review_files(rng)
    return {
        "review_files": files,
        "annotator_calls": _generate_annotator_calls(
            rng, [row[0] for row in files] + ["gone/1_1.txt"]
        ),
        "label_rows": _generate_label_rows(rng),
        "escaped_label_lines": _generate_label_lines(rng),
        "annotated_reviews": _generate_annotated_reviews(rng),
        "genre_mentions": _generate_genre_mentions(rng),
        "query_texts": _generate_query_texts(rng),
        "noun_index": [
            ("movie",),
            ("movy",),
            ("wolf",),
            ("mice",),
            ("mouse",),
            ("ghost",),
        ],
        "noun_exceptions": [("mice", "mouse"), ("plot", "story")],
        "noun_rules": [(7, "ves", "f"), (2, "ies", "y"), (1, "s", "")],
        "opinion_words": [
            ("good", 0.5),
            ("dreadful", -1.0),
            ("superb", 0.75),
            ("a", 0.0),
        ],
    }


def _random_text(rng: random.Random) -> str:
    length = rng.choice([0, 1, 5, 40])
    return "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(length))


def _random_sentiment(rng: random.Random) -> float:
    return float(np.float32(rng.choice(SENTIMENTS)))


def _random_nullable_list(rng: random.Random, make_item) -> list | None:
    length = rng.choice([None, 0, 1, 4, 4, 12, 12, 60])
    return None if length is None else [make_item() for _ in range(length)]


def _random_annotator_response(rng: random.Random) -> list | None:
    def make_entity():
        sentiment = rng.choice(
            [None] + 9 * [(rng.choice(SCORES), rng.choice(MAGNITUDES))]
        )
        return rng.choice([None] + 9 * [(rng.choice(NAMES), sentiment)])

    return _random_nullable_list(rng, make_entity)


def _generate_review_files(rng: random.Random) -> list[tuple]:
    names = [f"{review_id}_7.txt" for review_id in range(1, 14) if review_id != 6]
    names += [
        "003_1.txt",
        "3_2 (copy).txt",
        "40_.txt",
        f"{'9' * 18}_1.txt",
        f"{'9' * 19}_1.txt",
    ]
    names += [
        "notes.txt",
        "5_1.TXT",
        "5_1.txt.bak",
        "5_1.txt\n",
        "٣_1.txt",
        "4_x/readme.txt",
    ]
    return [
        (
            f"{split}/{orientation}/{name}",
            split,
            orientation,
            START + timedelta(rng.randrange(2)),
            _random_text(rng),
        )
        for split, orientation in CORPORA
        for name in names
    ]


def _generate_annotator_calls(rng: random.Random, paths: list[str]) -> list[tuple]:
    calls = []
    for path in paths:
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 7])):
            called_at = START + timedelta(minutes=30 * rng.randrange(12))
            logged_at = called_at + timedelta(
                seconds=rng.choice([1, 3600, 3600.000001, 250000])
            )
            outcome = rng.choice(["ok", "ok", "OK", "timeout", "quota"])
            response = (
                _random_annotator_response(rng) if outcome.lower() == "ok" else None
            )
            calls.append((len(calls), path, called_at, logged_at, outcome, response))
    calls += rng.choices(calls, k=len(calls) // 3)
    rng.shuffle(calls)
    return calls


def _random_film_id(rng: random.Random) -> str:
    return rng.choice(["0271829", "271829", *"123456", "f1", "1234567890", " 7"])


def _random_payload(rng: random.Random, encode) -> str:
    valid_payload = encode(rng.choices(GENRES, k=rng.choice([0, 1, 1, 2, 2, 3, 11])))
    return rng.choice(
        8 * [valid_payload]
        + [valid_payload[:-9] + "'", valid_payload[:-1], "b''", "fetch failed"]
    )


def _generate_label_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            index,
            *corpus,
            index // 2,
            _random_film_id(rng),
            _random_payload(rng, base64_payload),
        )
        for corpus in CORPORA
        for index in rng.sample(range(0, 30), 26)
    ]
    rows.append((30, "train", "pos", 0, None, None))
    rows.append((30, "test", "pos", 40, "8", base64_payload(["Unseen"])))
    return rows


def _generate_label_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for corpus, n_lines in zip(CORPORA, [40, 12, 25, 0]):
        for line_no in range(n_lines):
            index = rng.randrange(35)
            film_id = _random_film_id(rng)
            payload = _random_payload(rng, escaped_payload)
            line = f"{line_no}\t{index}\t{film_id}\t{payload}"
            malformed_lines = [
                "",
                HEADER,
                f"#{line}",
                f"{line}\t",
                "1\t2\t3",
                "1\t2\t3\t",
                " ",
            ]
            rows.append(
                (7 * line_no, *corpus, rng.choice(14 * [line] + malformed_lines))
            )
    rng.shuffle(rows)
    return rows


def _generate_annotated_reviews(rng: random.Random) -> list[tuple]:
    def make_mention():
        return rng.choice(ENTITIES), _random_sentiment(rng)

    rows = [
        (
            *corpus,
            rng.choice([0, 1, rng.randrange(8, 34), rng.randrange(8, 34)]),
            mentions,
        )
        for corpus in CORPORA
        for mentions in (_random_nullable_list(rng, make_mention) for _ in range(30))
    ]
    return rows + rng.choices(rows, k=15)


def _generate_genre_mentions(rng: random.Random) -> list[tuple]:
    rows = [("test", "pos", 99, "Unseen", "nowhere else", 1.0)]
    rows.append(("train", "pos", 98, "", "baon", 1.0))
    for corpus in CORPORA:
        for review_id in range(-3, 22):
            entities = rng.choices(ENTITIES, k=rng.choice([1, 3, 6])) + ["movie"]
            genres = rng.choices([*GENRES, "NA", None], k=rng.choice([1, 1, 2]))
            for entity in entities:
                sentiment = _random_sentiment(rng)
                rows += [
                    (*corpus, review_id, genre, entity, sentiment) for genre in genres
                ]
    return rows + rng.choices(rows, k=40)


def _generate_query_texts(rng: random.Random) -> list[tuple]:
    rows = [
        (
            text_id,
            rng.choice([1, rng.randrange(12)]),
            START,
            _random_text(rng) or None,
            _random_annotator_response(rng),
        )
        for text_id in rng.sample(range(-5, 100), 30)
    ]
    return rows + [
        (200, 50, START, None, None),
        (201, 51, START, "", [("unknown", ("1", "1"))]),
    ]
