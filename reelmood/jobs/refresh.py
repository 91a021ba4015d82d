"""Propagate new and updated reviews to the stored profiles."""

from pyspark.sql import DataFrame

from reelmood.jobs.extraction import annotate_and_materialize, log_failures
from reelmood.operators.annotation import Annotator, filter_successful
from reelmood.operators.facts import join_labels, get_latest_reviews, to_facts
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.profiles import build_weighted_entries
from reelmood.operators.reviews import filter_numbered_files
from reelmood.schemas import REVIEW_KEY
from reelmood.scratch import materialize_with_size, scratch_scope
from reelmood.sources.workspace import Workspace

_FIRST_VERSION = "copy"


@scratch_scope()
def start_working_copy(reviews: DataFrame, labels: DataFrame, out: str) -> DataFrame:
    """Write annotated reviews with their facts and profiles, unless they already exist in `out`."""
    workspace = Workspace(reviews.sparkSession, out)
    stored_reviews = workspace.current_annotations.apply(
        lambda _: reviews, _FIRST_VERSION
    )
    facts = workspace.current_facts.apply(
        lambda _: to_facts(join_labels(stored_reviews, labels)), _FIRST_VERSION
    )
    return workspace.current_profiles.apply(
        lambda _: build_weighted_entries(facts, histogram=True), _FIRST_VERSION
    )


@scratch_scope()
def refresh_profiles(
    files: DataFrame,
    labels: DataFrame,
    annotator: Annotator,
    lemmatizer: Lemmatizer | None,
    out: str,
) -> DataFrame:
    """Upsert successfully annotated reviews into the working copy, and return its new profiles.

    Facts are recomputed only for those reviews. Each table update is atomic and the upsert is
    idempotent, so an interrupted run leaves either the old or the new profiles, and a rerun
    completes the job.
    """
    workspace = Workspace(files.sparkSession, out)
    results = annotate_and_materialize(
        filter_numbered_files(files), annotator, lemmatizer
    )
    log_failures(workspace, "refresh", results, workspace.current_annotations.read())
    latest_reviews = materialize_with_size(
        get_latest_reviews(filter_successful(results))
    )
    changed_keys = latest_reviews.reduced_to(
        latest_reviews.frame.select(*REVIEW_KEY)
    ).for_join()

    def upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return stored.join(changed_keys, list(REVIEW_KEY), "left_anti").unionByName(
            updates
        )

    workspace.current_annotations.apply(
        lambda stored: upsert(stored, latest_reviews.frame)
    )
    facts = workspace.current_facts.apply(
        lambda stored: upsert(
            stored, to_facts(join_labels(latest_reviews.frame, labels))
        )
    )
    return workspace.current_profiles.apply(
        lambda _: build_weighted_entries(facts, histogram=True)
    )
