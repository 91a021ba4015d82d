"""Synthetic reviews whose entities are predictive of their genre."""

import random

GENRES = ["Caper", "Fable", "Farce", "Quiz"]


def sample_genre_entities(rng: random.Random, genre: str) -> list[str]:
    """Sample a mix of genre-specific, common and unique entities for one review."""
    genre_entities = [f"{genre.lower()} {rng.randrange(12)}" for _ in range(4)]
    return [
        *genre_entities,
        "movie",
        f"common {rng.randrange(30)}",
        f"rare {rng.random()}",
    ]


def generate_genre_facts(n_reviews: int = 240) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for review_id in range(n_reviews):
        split, genre = "test" if review_id % 4 == 0 else "train", rng.choice(GENRES)
        rows += [
            (split, "pos", review_id, genre, e, 0.5)
            for e in sample_genre_entities(rng, genre)
        ]
    edge_cases = [
        ("test", "pos", -1, "Unseen", "", 0.0),
        ("test", "pos", -2, None, "movie", 0.0),
    ]
    return [*rows, *edge_cases, ("test", "neg", 1, "Farce", "movie", 0.0)]
