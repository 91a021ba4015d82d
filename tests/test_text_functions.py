"""Tests for name cleaning and for parsing numbers, lines, file names and label payloads."""

import base64
import pickle

import pytest
from pyspark.sql import functions as F

from reelmood.functions import payloads, text
from tests.awkward_data import base64_payload, pickle_names, escaped_payload
from tests.support import frame


def check(spark, column_fn, expected: dict):
    input_df = frame(spark, [(value,) for value in expected], "value string")
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


def test_clean_name_lowercases_and_keeps_only_ascii_letters_and_spaces(spark):
    names = {
        "Sci-Fi": "scifi",
        "Apollo 13": "apollo ",
        "1979": "",
        "Café": "caf",
        " A\tB": " ab",
    }
    check(spark, text.clean_name, names | {None: None})


def test_number_or_zero_parses_decimal_strings_as_doubles(spark):
    numbers = {
        "-0.4": -0.4,
        "3": 3.0,
        "5e-1": 0.5,
        " 0.25 ": 0.25,
        ".5": 0.5,
        "+1.": 1.0,
    }
    check(spark, text.number_or_zero, numbers | {"1e300": 1e300, "-1e-300": -1e-300})


def test_number_or_zero_returns_zero_for_invalid_or_non_finite_values(spark):
    invalid_values = [
        None,
        "",
        "n/a",
        "0,5",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
    ]
    check(spark, text.number_or_zero, dict.fromkeys(invalid_values, 0.0))


def test_review_id_is_parsed_from_file_name(spark):
    valid_paths = {
        "a/pos/812_9.txt": 813,
        "007_9.txt": 8,
        "a/0_.txt": 1,
        f"{'9' * 18}_.txt": 10**18,
    }
    invalid_paths = [
        "notes.txt",
        "5.txt",
        "5_1.TXT",
        "5_1.txt\n",
        "5_1/a.txt",
        f"{'9' * 19}_1.txt",
    ]
    check(spark, text.review_id, valid_paths | dict.fromkeys(invalid_paths, 0))
    check(spark, lambda path: text.review_id(path, offset=0), {"a/pos/812_9.txt": 812})


def test_film_ids_ignore_leading_zeros(spark):
    invalid_ids = dict.fromkeys(["", "f1", " 1", "1\n", "-1", "1234567890", None])
    check(spark, text.film_number, {"0271829": 271829, "271829": 271829} | invalid_ids)


def test_lines_are_split_on_cr_lf_or_crlf(spark):
    lines_by_body = {
        "": [],
        "\n": [""],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\r\r\n": ["a", ""],
    }
    lines_by_body |= {"\n\na": ["", "", "a"], "a b\x0c": ["a b\x0c"]}
    check(
        spark,
        text.join_lines,
        {body: " ".join(lines) for body, lines in lines_by_body.items()},
    )
    check(
        spark,
        text.count_lines,
        {body: len(lines) for body, lines in lines_by_body.items()},
    )


@pytest.mark.parametrize(
    "decode, encode",
    [
        (payloads.base64_names, base64_payload),
        (payloads.escaped_names, escaped_payload),
    ],
)
def test_payloads_of_varying_length_round_trip(spark, decode, encode):
    name_lists = [
        [],
        ["Quiz"],
        ["Burlesque", "Iraq", "Xqa", "Sci-Fi Saga"],
        ["Farce"] * 250,
    ]
    name_lists += [["q" * length, "Xe"] for length in [*range(2, 130), 255, 256, 300]]
    expected = {
        encode(names, protocol): names for names in name_lists for protocol in (2, 3)
    }
    check(spark, decode, expected)


def test_malformed_payloads_decode_to_null(spark):
    # Synthetic pickle payloads, deliberately corrupted.
    single = pickle_names(["Quiz"], 3)
    pair = pickle_names(["Quiz", "Farce"], 3)
    malformed = [pair[:length] for length in range(len(pair))] + [
        pair + b".",
        b"x" + pair,
    ]
    malformed += [
        pair.replace(b"X\x04", b"X\x05"),
        pair.replace(b"(", b""),
        single.replace(b"a.", b"e."),
    ]
    malformed += [
        pickle_names(["Quiz"], 4),
        pickle_names(["Quiz 2"], 3),
        pickle.dumps(["Quiz", 1], 3),
    ]
    malformed += [pickle.dumps(print, 3)]
    check(
        spark,
        payloads.escaped_names,
        {str(raw): None for raw in malformed} | {None: None},
    )
    check(
        spark,
        payloads.base64_names,
        {str(base64.b64encode(raw)): None for raw in malformed},
    )
    check(
        spark,
        payloads.base64_names,
        dict.fromkeys([None, "b'", "b'g==='", "b'a'", "text"]),
    )


def test_empty_or_invalid_payloads_use_fallback_genres(spark):
    def make_genre_decoder(**fallbacks):
        return lambda value: payloads.genres_or_fallback(
            payloads.base64_names(value), **fallbacks
        )

    empty_payload = base64_payload([])
    check(
        spark,
        make_genre_decoder(),
        {None: ["NA"], "b''": ["NA"], empty_payload: ["NA"]},
    )
    check(
        spark,
        make_genre_decoder(on_empty=()),
        {None: ["NA"], "b''": ["NA"], empty_payload: []},
    )
    check(
        spark,
        make_genre_decoder(on_error=()),
        {None: [], "b''": [], empty_payload: ["NA"]},
    )
