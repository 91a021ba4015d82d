"""Utilities for locating and inspecting tokenizer files."""

import os
from pathlib import Path


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether every added token is a single word that matches regardless of context."""
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
