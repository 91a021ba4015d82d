"""Lexicon-based sentiment annotation that needs no external service.

A sentence's score is the mean polarity of its opinion words, and its magnitude is the sum of their
absolute polarities. Every word of five or more letters is a mention with its sentence's sentiment.
"""

import json
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmood.functions.arrays import array_sum, bind_once, collect_sorted
from reelmood.functions.mentions import make_mention
from reelmood.operators.annotation import ANNOTATED, Annotator
from reelmood.scratch import broadcast_if_small

MIN_MENTION_LETTERS = 5
# A lexicon of up to this many words is inlined in the query plan, so scoring needs no shuffle.
# A larger one is joined to the tokenized texts.
MAX_INLINE_WORDS = 50_000

_IGNORED_CHARS_PATTERN = r"[^a-z .!?\n]"
_SENTENCE_END_PATTERN = r"[.!?\n]+"


class Lexicon:
    """Scores the sentiment of each text's `body`. `key` names a column that identifies a text."""

    def __init__(self, opinion_words: DataFrame, key: str = "file_path"):
        self._key = key
        words = opinion_words.select("word", "polarity")
        head = words.take(MAX_INLINE_WORDS + 1)
        self._inline = _inline_lookup(head) if len(head) <= MAX_INLINE_WORDS else None
        self._words = None if self._inline else broadcast_if_small(words)

    def with_mentions(self, texts: DataFrame) -> DataFrame:
        """Replace `body` with its `mentions`, in text order."""

        def to_mention(word: Column, sentiment: Column) -> Column:
            return make_mention(
                word, (sentiment["score"] * sentiment["magnitude"]).cast("float")
            )

        return self._describe_words(texts, "mentions", to_mention)

    def annotator(self) -> Annotator:
        """Return a lexicon-backed annotator as a drop-in replacement for the annotation service."""

        def to_raw_entity(word: Column, sentiment: Column) -> Column:
            string_sentiment = sentiment.cast("struct<score:string,magnitude:string>")
            return F.struct(word.alias("name"), string_sentiment.alias("sentiment"))

        def annotate(texts: DataFrame) -> DataFrame:
            return self._describe_words(texts, "entities", to_raw_entity).withColumns(
                {
                    "state": F.lit(ANNOTATED),
                    "attempts": F.lit(1),
                    "last_error": F.lit(None).cast("string"),
                }
            )

        return annotate

    def _describe_words(
        self,
        texts: DataFrame,
        name: str,
        build_mention: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Replace `body` with an array of `build_mention(word, sentence sentiment)` per mention."""

        def extract_mentions(words: Column, sentiment: Column) -> Column:
            long_words = F.filter(
                words, lambda word: F.octet_length(word) >= MIN_MENTION_LETTERS
            )
            return F.transform(long_words, lambda word: build_mention(word, sentiment))

        cleaned = F.regexp_replace(
            F.lower(F.coalesce("body", F.lit(""))), _IGNORED_CHARS_PATTERN, ""
        )
        sentences = F.transform(
            F.split(cleaned, _SENTENCE_END_PATTERN), lambda text: F.split(text, " ")
        )
        tokenized = texts.withColumn("sentences", sentences).drop("body")
        scored = (
            self._score_inline(tokenized)
            if self._inline
            else self._score_by_join(tokenized)
        )
        mentions = F.flatten(F.zip_with("sentences", "feelings", extract_mentions))
        return scored.withColumn(name, mentions).drop("sentences", "feelings")

    def _score_inline(self, texts: DataFrame) -> DataFrame:
        def compute_sentiment(polarities: Column) -> Column:
            score = F.try_divide(array_sum(polarities), F.size(polarities))
            magnitude = F.aggregate(
                polarities, F.lit(0.0), lambda acc, x: acc + F.abs(x)
            )
            return _sentiment_struct(score, magnitude)

        def score_sentence(words: Column) -> Column:
            return bind_once(
                F.array_compact(F.transform(words, self._inline)), compute_sentiment
            )

        return texts.withColumn("feelings", F.transform("sentences", score_sentence))

    def _score_by_join(self, texts: DataFrame) -> DataFrame:
        sentiment = _sentiment_struct(F.avg("polarity"), F.sum(F.abs("polarity")))
        sentence_sentiments = (
            texts.select(
                self._key, F.posexplode_outer("sentences").alias("sentence_no", "words")
            )
            .select(self._key, "sentence_no", F.explode_outer("words").alias("word"))
            .join(self._words, "word", "left")
            .groupBy(self._key, "sentence_no")
            .agg(sentiment.alias("feeling"))
            .groupBy(self._key)
            .agg(collect_sorted("sentence_no", "feeling")["feeling"].alias("feelings"))
        )
        return texts.join(sentence_sentiments, self._key)


def _sentiment_struct(score: Column, magnitude: Column) -> Column:
    return F.struct(
        F.zeroifnull(score).alias("score"), F.zeroifnull(magnitude).alias("magnitude")
    )


def _inline_lookup(words: Sequence[Row]) -> Callable[[Column], Column]:
    """Return a function that looks up a word's polarity in a literal hash table.

    Map lookups in Spark are linear scans, so the words are bucketed into many small maps by CRC32.
    """
    buckets = [{} for _ in range(len(words) + 1)]
    for word, polarity in words:
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = polarity
    hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,double>>")

    def get_polarity(word: Column) -> Column:
        bucket = (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        return F.try_element_at(hash_table[bucket], word)

    return get_polarity
