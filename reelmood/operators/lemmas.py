"""Noun lemmatization with a single lookup join.

The lemma of a whole string is its listed exception if it has one, otherwise the result of the
lowest-numbered suffix rule that yields a known noun, otherwise the string itself. Applying the
rules in reverse to the known nouns precomputes every string that changes, so no rule has to be
evaluated on the mentions themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import collect_sorted
from reelmood.functions.mentions import make_mention
from reelmood.functions.text import clean_name
from reelmood.operators.ordering import first_per_group
from reelmood.scratch import broadcast_if_small


def build_lemma_lookup(
    noun_index: DataFrame, exceptions: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return `word_form`, `lemma` and `via` for every string covered by an exception or a rule."""
    lemma = F.col("lemma")
    new_suffix = F.col("new_suffix")
    # Join each noun to the rules whose new suffix ends in its last letter or is empty.
    last_letters = F.array_distinct(F.array(F.substring(lemma, -1, 1), F.lit("")))
    stem = F.left(lemma, F.length(lemma) - F.length(new_suffix))
    regular_forms = (
        noun_index.withColumn("last_letter", F.explode(last_letters))
        .join(
            rules.withColumn("last_letter", F.substring(new_suffix, -1, 1)),
            "last_letter",
        )
        .filter(lemma.endswith(new_suffix))
        .select(F.concat(stem, "old_suffix").alias("word_form"), lemma, "rule_no")
    )
    candidates = exceptions.unionByName(regular_forms, allowMissingColumns=True)
    lemma_source = F.when(F.col("rule_no").isNull(), "exception").otherwise("rule")
    deduplicated = first_per_group(
        candidates, ["word_form"], [F.asc_nulls_first("rule_no")]
    )
    return deduplicated.select("word_form", lemma, lemma_source.alias("via"))


class Lemmatizer:
    """Replaces entities with their lemmas. The lookup table is built once and can be reused."""

    def __init__(self, noun_index: DataFrame, exceptions: DataFrame, rules: DataFrame):
        self._forms = broadcast_if_small(
            build_lemma_lookup(noun_index, exceptions, rules)
        )

    def lemmatize(self, df: DataFrame) -> DataFrame:
        """Replace the `entity` column with its lemma."""
        with_lemmas = self._look_up(df, "entity")
        return with_lemmas.withColumn("entity", F.col("lemma")).select(*df.columns)

    def lemmatize_mentions(self, reviews: DataFrame) -> DataFrame:
        """Lemmatize the entities in `mentions`. The other columns must uniquely identify a row."""
        other_cols = [name for name in reviews.columns if name != "mentions"]
        exploded = reviews.select(
            *other_cols, F.posexplode_outer("mentions").alias("place", "item")
        )
        lemmatized = self.lemmatize(exploded.select(*other_cols, "place", "item.*"))
        mention = make_mention(F.col("entity"), F.col("sentiment")).alias("item")
        sorted_mentions = collect_sorted(
            "place", mention, where=F.col("place").isNotNull()
        )
        regrouped = lemmatized.groupBy(*other_cols).agg(
            sorted_mentions["item"].alias("mentions")
        )
        return regrouped.select(*reviews.columns)

    def trace(self, names: DataFrame) -> DataFrame:
        """Add each normalization step for `raw_name`: `cleaned`, `lemma`, `via` and `entity`."""
        with_lemmas = self._look_up(
            names.withColumn("cleaned", clean_name("raw_name")), "cleaned"
        )
        return with_lemmas.withColumn("entity", F.trim("lemma"))

    def _look_up(self, df: DataFrame, word_col: str) -> DataFrame:
        joined = df.join(self._forms, F.col(word_col) == F.col("word_form"), "left")
        return joined.drop("word_form").withColumns(
            {
                "lemma": F.coalesce("lemma", word_col),
                "via": F.coalesce("via", F.lit("none")),
            }
        )
