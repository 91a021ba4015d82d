"""Match annotated queries against stored profiles."""

from pyspark.sql import DataFrame

from reelmood.operators import matching
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.profiles import build_weighted_entries
from reelmood.operators.queries import query_mentions
from reelmood.scratch import scratch_scope
from reelmood.sources.stages import ScopeFilter, filter_by_scope
from reelmood.sources.workspace import Workspace

METRICS = {
    "gaussian": matching.match_gaussian,
    "jaccard": matching.match_jaccard,
    "gaussian-unfolded": matching.match_gaussian_unfolded,
    "jaccard-unfolded": matching.match_jaccard_unfolded,
}


@scratch_scope()
def store_training_profiles(facts: DataFrame, out: str) -> DataFrame:
    """Write training profiles used only for matching, which does not need a `vocab_index`.

    They are written to a separate table, so the published profiles in `out` are unaffected.
    """
    entries = build_weighted_entries(
        filter_by_scope(facts, split="train"), histogram=True
    )
    return Workspace(facts.sparkSession, out).matching_profiles.write(
        entries, split="train"
    )


def match_queries(
    texts: DataFrame,
    out: str,
    metric: str = "gaussian",
    orientation: ScopeFilter = None,
    genres: ScopeFilter = None,
    lemmatizer: Lemmatizer | None = None,
) -> DataFrame:
    """Score each query entity against the published training profiles (all of them by default)."""
    stage = Workspace(texts.sparkSession, out).profiles
    profiles = stage.read(split="train", orientation=orientation, genre=genres)
    return METRICS[metric](query_mentions(texts, lemmatizer), profiles)
