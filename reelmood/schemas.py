"""Schemas and key columns for all input and output tables."""

# A corpus is a (split, orientation) pair. Review ids and statistics are scoped to one corpus.
CORPUS = ("split", "orientation")
SPLITS = ("train", "test")
ORIENTATIONS = ("pos", "neg")

REVIEW_KEY = (*CORPUS, "review_id")
BAG_KEY = (*CORPUS, "genre")
ENTRY_KEY = (*CORPUS, "genre", "entity")

# Placeholder for films whose label lookup failed. It is treated as a regular genre.
UNKNOWN_GENRE = "NA"

ANSWER_TYPE = (
    "array<struct<name:string,sentiment:struct<score:string,magnitude:string>>>"
)
MENTIONS_TYPE = "array<struct<entity:string,sentiment:float>>"
FOLDED_MENTIONS_TYPE = "array<struct<entity:string,sentiment:double>>"

_CORPUS_FIELDS = "split string, orientation string"
_REVIEW_FIELDS = f"{_CORPUS_FIELDS}, review_id bigint"
_ENTRY_FIELDS = f"{_CORPUS_FIELDS}, genre string, entity string"
_SENTIMENT_SUMMARY_FIELDS = "avg_sent double, std_sent double, sent_hist array<bigint>"

INPUT_TABLES = {
    "review_files": f"file_path string, {_CORPUS_FIELDS}, modified_at timestamp, body string",
    "annotator_calls": (
        "call_id bigint, file_path string, called_at timestamp, logged_at timestamp, "
        f"outcome string, entities {ANSWER_TYPE}"
    ),
    "label_rows": (
        f"row_index bigint, {_CORPUS_FIELDS}, row_pos bigint, film_id string, genre_payload string"
    ),
    "escaped_label_lines": f"line_offset bigint, {_CORPUS_FIELDS}, raw_line string",
    "annotated_reviews": f"{_REVIEW_FIELDS}, mentions {MENTIONS_TYPE}",
    "genre_mentions": f"{_REVIEW_FIELDS}, genre string, entity string, sentiment double",
    "query_texts": (
        "text_id bigint, query_id bigint, submitted_at timestamp, body string, "
        f"entities {ANSWER_TYPE}"
    ),
    "noun_index": "lemma string",
    "noun_exceptions": "word_form string, lemma string",
    "noun_rules": "rule_no bigint, old_suffix string, new_suffix string",
    "opinion_words": "word string, polarity double",
}

SCANNED_REVIEWS = (
    f"file_path string, {_REVIEW_FIELDS}, n_bytes bigint, problem string, body string"
)
LABEL_LINES = INPUT_TABLES["escaped_label_lines"]
MERGED_LABELS = (
    f"{_REVIEW_FIELDS}, film_id int, genres array<string>, origin string, usable boolean, "
    "line_offset bigint"
)
ANNOTATED_REVIEWS = INPUT_TABLES["annotated_reviews"]
MERGED_REVIEWS = f"{ANNOTATED_REVIEWS}, action string"
ANNOTATED_FILES = f"file_path string, {ANNOTATED_REVIEWS}"
FOLDED_FILES = f"file_path string, {_REVIEW_FIELDS}, mentions {FOLDED_MENTIONS_TYPE}"
ANNOTATION_FAILURES = (
    f"file_path string, {_CORPUS_FIELDS}, attempts int, state string, last_error string"
)
INCREMENTAL_FAILURES = f"job string, file_path string, {_REVIEW_FIELDS}, attempts int, last_error string, effect string"
UNSEEN_GENRES = "orientation string, genre string, count bigint"
ANSWERS = f"{ANNOTATION_FAILURES}, review_id bigint, entities {ANSWER_TYPE}"
FACTS = INPUT_TABLES["genre_mentions"]
ENTITY_STATS = f"{_ENTRY_FIELDS}, num_sents bigint, {_SENTIMENT_SUMMARY_FIELDS}"
MERGED_STATS = f"{ENTITY_STATS}, action string"
PROFILES = (
    f"{_ENTRY_FIELDS}, tfidf double, vocab_index bigint, {_SENTIMENT_SUMMARY_FIELDS}"
)
UNINDEXED_PROFILES = f"{_ENTRY_FIELDS}, tfidf double, {_SENTIMENT_SUMMARY_FIELDS}"
MEAN_PROFILES = f"{_ENTRY_FIELDS}, tfidf double, vocab_index bigint, sentiment double"
PROFILE_DOCUMENTS = f"orientation string, genre string, entity string, tfidf double, {_SENTIMENT_SUMMARY_FIELDS}"
BAG_PAGES = (
    f"{_CORPUS_FIELDS}, genre string, page_no bigint, entities array<struct<entity:string,n:bigint>>, "
    "entity_count bigint"
)
GENRE_VECTORS = (
    f"{_CORPUS_FIELDS}, genre string, vector_size int, indices array<int>, tf array<bigint>, "
    "tfidf array<double>"
)
QUERY_MENTIONS = "query_id bigint, text_id bigint, list_pos int, entity string, sentiment float, part bigint"
COUNTED_CALLS = (
    "call_id bigint, hour_start timestamp, failed boolean, late boolean, part bigint"
)
LATEST_ANSWERS = f"file_path string, call_id bigint, mentions {MENTIONS_TYPE}"
HOURLY_HEALTH = "hour_start timestamp, n_calls bigint, n_failed bigint, n_late bigint, failure_rate double"
BEST_MATCHES = (
    "query_id bigint, orientation string, genre string, n_shared bigint, score double"
)
TEXT_GENRES = "text_id bigint, orientation string, genre string, probability double"
