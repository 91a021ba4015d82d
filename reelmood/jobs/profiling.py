"""Build facts and profiles from stored annotations, stage by stage or end to end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.mentions import aggregate_mentions_by_entity
from reelmood.functions.statistics import SALIENCE_THRESHOLD
from reelmood.jobs.extraction import extract_entities
from reelmood.jobs.ingestion import join_by_position
from reelmood.operators import profiles
from reelmood.operators.annotation import Annotator, parse_successful_results
from reelmood.operators.facts import join_labels, to_facts
from reelmood.operators.labels import decode_escaped_lines
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.reviews import filter_numbered_files
from reelmood.reporting import LOGGER, log_report
from reelmood.schemas import CORPUS
from reelmood.scratch import materialize, scratch_scope
from reelmood.sources.stages import (
    ScopeFilter,
    RestartableStage,
    resolve_corpora,
    filter_by_scope,
)
from reelmood.sources.workspace import Workspace


def build_facts(
    reviews: DataFrame,
    labels: DataFrame,
    out: str,
    split: ScopeFilter = None,
    orientation: ScopeFilter = None,
) -> DataFrame:
    """Stage 2: write one fact row per review mention and genre of the reviewed film."""
    facts = to_facts(join_labels(reviews, labels))
    stage = Workspace(reviews.sparkSession, out).facts
    return stage.write(facts, split=split, orientation=orientation)


@scratch_scope()
def build_profiles(
    facts: DataFrame,
    out: str,
    split: ScopeFilter = None,
    orientation: ScopeFilter = None,
    threshold: float = SALIENCE_THRESHOLD,
) -> DataFrame:
    """Stage 3: write one profile per corpus and genre, and log the row count after each step."""
    scope = {"split": split, "orientation": orientation}
    scoped_facts = filter_by_scope(facts, **scope)
    stats = materialize(
        profiles.compute_profile_stats(
            scoped_facts, histogram=True, threshold=threshold
        )
    )
    row_counts = profiles.collect_row_counts(stats)
    log_report("profile rows", row_counts)
    stage = Workspace(facts.sparkSession, out).profiles
    return stage.write(profiles.build_genre_profiles(stats, row_counts), **scope)


def run_all_stages(
    files: DataFrame,
    labels: DataFrame,
    annotator: Annotator,
    lemmatizer: Lemmatizer | None,
    out: str,
    split: ScopeFilter = None,
    orientation: ScopeFilter = None,
) -> DataFrame:
    """Run stages 1 to 3, each on the previous stage's output. A restart skips completed work.

    A stage is complete for a corpus if its write finished no earlier than that of its input.
    """
    workspace = Workspace(files.sparkSession, out)
    corpora = resolve_corpora(split, orientation)
    for scope in _get_pending_partitions(corpora, workspace.annotations):
        extract_entities(files, annotator, lemmatizer, out, *scope)
    for scope in _get_pending_partitions(
        corpora, workspace.facts, after=workspace.annotations
    ):
        numbered_reviews = workspace.annotations.read().filter(F.col("review_id") > 0)
        build_facts(numbered_reviews, labels, out, *scope)
    for scope in _get_pending_partitions(
        corpora, workspace.profiles, after=workspace.facts
    ):
        build_profiles(workspace.facts.read(), out, *scope)
    return workspace.profiles.read(split=split, orientation=orientation)


def _get_pending_partitions(
    corpora: list[tuple[str, str]],
    stage: RestartableStage,
    after: RestartableStage | None = None,
) -> list[tuple[ScopeFilter, ScopeFilter]]:
    """Return the (split, orientation) filters that the stage still has to run for.

    This is one combined filter if every corpus is pending, otherwise one per pending corpus.
    """

    def is_finished(corpus: tuple[str, str]) -> bool:
        finished_at = stage.finished_at(*corpus)
        return finished_at is not None and (
            not after or finished_at >= after.finished_at(*corpus)
        )

    pending = [corpus for corpus in corpora if not is_finished(corpus)]
    LOGGER.info("%s: %d of %d corpora to build", stage.path, len(pending), len(corpora))
    return [tuple(map(set, zip(*corpora)))] if pending == corpora else pending


@scratch_scope()
def build_mean_profiles(
    files: DataFrame,
    labels: DataFrame,
    annotator: Annotator,
    out: str,
    split: ScopeFilter = None,
    orientation: ScopeFilter = None,
) -> DataFrame:
    """Legacy job: build unfiltered profiles that count each entity once per review."""
    scope = {"split": split, "orientation": orientation}
    workspace = Workspace(files.sparkSession, out)
    aggregated_reviews = _build_aggregated_reviews(
        filter_by_scope(files, **scope), annotator
    )
    reviews = workspace.folded_annotations.write(aggregated_reviews, **scope)
    facts = workspace.folded_facts.write(
        to_facts(join_labels(reviews, labels)), **scope
    )
    return workspace.mean_profiles.write(profiles.mean_profiles(facts), **scope)


def mean_profiles_by_position(
    files: DataFrame, escaped_lines: DataFrame, annotator: Annotator
) -> DataFrame:
    """Build mean profiles by joining labels on position, for label files with unreliable ids."""
    labels = decode_escaped_lines(escaped_lines, on_empty=())
    pairs = join_by_position(files, labels.select(*CORPUS, "line_offset", "genres"))
    reviews = _build_aggregated_reviews(files, annotator)
    return profiles.mean_profiles(
        to_facts(reviews.join(pairs.select("file_path", "genres"), "file_path"))
    )


def _build_aggregated_reviews(files: DataFrame, annotator: Annotator) -> DataFrame:
    reviews = parse_successful_results(annotator(filter_numbered_files(files)))
    return reviews.withColumn("mentions", aggregate_mentions_by_entity("mentions"))
