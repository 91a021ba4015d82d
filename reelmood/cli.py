"""Command-line interface with one subcommand per job, plus `query` to run any named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs import (
    classification,
    extraction,
    ingestion,
    matching,
    profiling,
    publishing,
    refresh,
)
from reelmood.models import forest_tuning
from reelmood.models.bag_forest import BagForest, ForestSettings
from reelmood.models.bayes import BayesModel
from reelmood.models.forests import DEFAULT_SEED
from reelmood.models.vocabulary import VOCABULARY_SIZE
from reelmood.operators.annotation import MAX_ATTEMPTS, Annotator
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.model_annotator import model_annotator
from reelmood.operators.weights import MIN_BAG_PERCENT
from reelmood.plans import inputs
from reelmood.plans.catalog import discover_queries
from reelmood.reporting import LOGGER
from reelmood.schemas import ORIENTATIONS, PROFILE_DOCUMENTS, SPLITS
from reelmood.session import build_session
from reelmood.sources.documents import DocumentCollection
from reelmood.sources.review_folders import read_review_folders
from reelmood.sources.stages import filter_by_scope
from reelmood.sources.tables import read_table, stream_table
from reelmood.sources.text_files import queries_from_texts
from reelmood.sources.workspace import Workspace
from reelmood.streaming import annotation as annotation_streams
from reelmood.streaming import profiling as profiling_streams
from reelmood.streaming import queries as query_streams


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments of a CLI invocation, with accessors for its inputs."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.args.data, name)

    def target(self) -> tuple[str, str | None, str | None]:
        """Return the output directory, split and orientation to build a stage for."""
        return self.args.out, self.args.split, self.args.orientation

    def workspace(self) -> Workspace:
        return Workspace(self.spark, self.args.out)

    def files(self) -> DataFrame:
        if self.args.review_folders:
            return read_review_folders(self.spark, self.args.review_folders)
        return self.table("review_files")

    def labels(self) -> DataFrame:
        if self.args.label_file:
            return ingestion.ingest_label_files(
                self.spark, self.args.label_file, self.args.out
            )
        return inputs.labels(self.spark, self.args.data)

    def reviews(self) -> DataFrame:
        return self._stored_or_input("annotations", "annotated_reviews")

    def facts(self) -> DataFrame:
        return self._stored_or_input("facts", "genre_mentions")

    def _stored_or_input(self, previous_stage: str, input_table: str) -> DataFrame:
        if self.args.from_stages is None:
            return self.table(input_table)
        return getattr(self.workspace(), self.args.from_stages or previous_stage).read()

    def texts(self) -> DataFrame:
        """Return annotated queries. `--text` has no recorded responses, so defaults to the lexicon."""
        if self.args.text:
            annotator = self.annotator(self.args.annotator or "lexicon", "text_id")
            return annotator(queries_from_texts(self.spark, self.args.text))
        texts_df = self.table("query_texts")
        return (
            self.annotator(key="text_id")(texts_df) if self.args.annotator else texts_df
        )

    def annotator(self, name: str | None = None, key: str = "file_path") -> Annotator:
        name = name or self.args.annotator
        if name is None:
            return inputs.service(self.spark, self.args.data)
        if name == "lexicon":
            return inputs.lexicon(self.spark, self.args.data, key).annotator()
        args = self.args
        limits = args.max_tries, args.retry_delay, args.calls_per_task, args.max_tasks
        return model_annotator(resolve_name(name), *limits)

    def lemmatizer(self) -> Lemmatizer:
        return inputs.lemmatizer(self.spark, self.args.data)

    def forest_settings(self) -> ForestSettings:
        field_names = vars(self.args).keys() & {
            field.name for field in fields(ForestSettings)
        }
        return ForestSettings(
            **{name: getattr(self.args, name) for name in field_names}
        )

    def saved_model(self) -> BayesModel:
        return BayesModel.load(
            self.spark, classification.get_bayes_model_path(self.args.out)
        )


_OPTIONS = {
    "--out": {"required": True, "help": "folder for stored stages and models"},
    "--split": {"choices": SPLITS, "help": "only this split"},
    "--orientation": {"choices": ORIENTATIONS, "help": "only this orientation"},
    "--review-folders": {
        "metavar": "ROOT",
        "help": "read text files instead of review_files",
    },
    "--label-file": {
        "nargs": 3,
        "action": "append",
        "metavar": ("SPLIT", "ORIENTATION", "PATH"),
        "help": "read tab-separated files instead of label_rows; once per corpus",
    },
    "--annotator": {
        "help": "`lexicon`, or `module:load_model`; by default the recorded answers"
    },
    "--max-tries": {
        "type": int,
        "default": MAX_ATTEMPTS,
        "help": "calls to a model for one text",
    },
    "--retry-delay": {
        "type": float,
        "default": 1.0,
        "help": "seconds between those calls",
    },
    "--calls-per-task": {
        "type": int,
        "default": 1,
        "help": "calls that a task makes at once",
    },
    "--max-tasks": {
        "type": int,
        "help": "tasks that call the model; by default as the scan has",
    },
    "--from-stages": {
        "nargs": "?",
        "const": "",
        "metavar": "TABLE",
        "help": "read the previous stage from --out, or a table there such as resumed_annotations",
    },
    "--text": {
        "nargs": "+",
        "action": "append",
        "help": "one query of one or more texts, instead of query_texts; may be repeated",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--vocabulary-size": {
        "type": int,
        "default": VOCABULARY_SIZE,
        "help": "entities per model",
    },
    "--min-percent": {
        "type": float,
        "default": MIN_BAG_PERCENT,
        "help": "the part of its bag that an entity must make up; 0 keeps all",
    },
    "--min-percents": {
        "type": float,
        "nargs": "+",
        "default": forest_tuning.MIN_PERCENT_GRID,
    },
    "--min-dfs": {"type": int, "nargs": "+", "default": forest_tuning.MIN_DF_GRID},
    "--bootstrap": {
        "action": "store_true",
        "help": "grow each tree on a resample of the bags",
    },
    "--saturate": {
        "action": "store_true",
        "help": "level the weights off, for small bags",
    },
    "--tuned-for": {
        "choices": ORIENTATIONS,
        "help": "use the forest that `tune-forest` saved",
    },
    "--metric": {"choices": list(matching.METRICS), "default": "gaussian"},
    "--genre": {
        "action": "append",
        "help": "only this genre's profiles; may be repeated",
    },
    "--lemmas": {"action": "store_true", "help": "lemmatize the queries' entities"},
    "--batch-name": {
        "required": True,
        "help": "a batch of this name is applied only once",
    },
    "--format": {"default": "json", "help": "the Spark connector of the store"},
    "--option": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("KEY", "VALUE"),
        "help": "an option of the connector, such as `path`; may be repeated",
    },
    "--interval": {
        "help": "keep running, as in '1 minute'; by default stop when caught up"
    },
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "see `list`",
    },
}
_STAGE_OPTIONS = ("--out", "--split", "--orientation")
_ANNOTATOR_OPTIONS = (
    "--annotator",
    "--max-tries",
    "--retry-delay",
    "--calls-per-task",
    "--max-tasks",
)
_FILE_OPTIONS = ("--review-folders", *_ANNOTATOR_OPTIONS)
_QUERY_OPTIONS = ("--out", "--orientation", "--text", *_ANNOTATOR_OPTIONS)
_FOREST_OPTIONS = (
    "--from-stages",
    "--seed",
    "--vocabulary-size",
    "--bootstrap",
    "--saturate",
)
_STREAM_OPTIONS = ("--out", "--interval")

_COMMANDS: dict[Callable[[Run], DataFrame], Sequence[str]] = {}


def register_command(*options: str) -> Callable:
    """Register a function as a subcommand with these options, using its docstring as help text."""

    def decorator(handler: Callable[[Run], DataFrame]) -> Callable[[Run], DataFrame]:
        _COMMANDS[handler] = options
        return handler

    return decorator


@register_command("name")
def query(run: Run) -> DataFrame:
    """Run a named query."""
    return discover_queries()[run.args.name](run.spark, run.args.data)


@register_command("--out", "--review-folders")
def ingest(run: Run) -> DataFrame:
    """Ingest review files into Parquet and quarantine invalid ones."""
    return ingestion.ingest_reviews(run.files(), run.args.out)


@register_command(*_STAGE_OPTIONS, *_FILE_OPTIONS)
def extract(run: Run) -> DataFrame:
    """Stage 1: annotate review files."""
    return extraction.extract_entities(
        run.files(), run.annotator(), run.lemmatizer(), *run.target()
    )


@register_command(*_STAGE_OPTIONS, "--label-file", "--from-stages")
def facts(run: Run) -> DataFrame:
    """Stage 2: join annotated reviews with genre labels."""
    return profiling.build_facts(run.reviews(), run.labels(), *run.target())


@register_command(*_STAGE_OPTIONS, "--from-stages")
def profiles(run: Run) -> DataFrame:
    """Stage 3: build genre profiles from facts."""
    return profiling.build_profiles(run.facts(), *run.target())


@register_command(*_STAGE_OPTIONS, *_FILE_OPTIONS, "--label-file")
def all_stages(run: Run) -> DataFrame:
    """Run stages 1 to 3, skipping work completed by a previous run."""
    return profiling.run_all_stages(
        run.files(), run.labels(), run.annotator(), run.lemmatizer(), *run.target()
    )


@register_command(*_STAGE_OPTIONS, *_FILE_OPTIONS, "--label-file")
def mean_profiles(run: Run) -> DataFrame:
    """Build the legacy, unfiltered profiles from review files."""
    return profiling.build_mean_profiles(
        run.files(), run.labels(), run.annotator(), *run.target()
    )


@register_command("--out", *_FILE_OPTIONS, "--from-stages")
def resume(run: Run) -> DataFrame:
    """Annotate only the reviews that are not stored yet."""
    return extraction.resume_extraction(
        run.files(), run.reviews(), run.annotator(), run.lemmatizer(), run.args.out
    )


@register_command("--out", *_FILE_OPTIONS, "--from-stages")
def upsert(run: Run) -> DataFrame:
    """Annotate review files and upsert the results into the stored annotations."""
    return extraction.upsert_annotations(
        run.files(), run.reviews(), run.annotator(), run.lemmatizer(), run.args.out
    )


@register_command("--out", *_FILE_OPTIONS, "--from-stages", "--label-file")
def refresh_profiles(run: Run) -> DataFrame:
    """Incrementally refresh a working copy of the profiles from new and updated review files."""
    labels_df, output_dir = run.labels(), run.args.out
    refresh.start_working_copy(run.reviews(), labels_df, output_dir)
    return refresh.refresh_profiles(
        run.files(), labels_df, run.annotator(), run.lemmatizer(), output_dir
    )


@register_command("--out")
def merge_labels(run: Run) -> DataFrame:
    """Merge the labels of both formats into one stored table."""
    label_dfs = run.table("label_rows"), run.table("escaped_label_lines")
    return ingestion.merge_label_formats(*label_dfs, run.args.out)


@register_command("--out", "--from-stages", "--batch-name")
def add_stats(run: Run) -> DataFrame:
    """Idempotently merge a batch of facts into the stored entity statistics."""
    return publishing.add_to_stats(run.facts(), run.args.batch_name, run.args.out)


@register_command("--out", "--genre", "--format", "--option")
def export_profiles(run: Run) -> DataFrame:
    """Append the stored training profiles to a document store."""
    collection = DocumentCollection(
        run.args.format, dict(run.args.option), PROFILE_DOCUMENTS
    )
    profiles_df = run.workspace().profiles.read(split="train", genre=run.args.genre)
    return publishing.export_profiles(profiles_df, collection)


@register_command("--out", "--orientation", "--from-stages", "--vocabulary-size")
def train(run: Run) -> DataFrame:
    """Train and save the Naive Bayes model."""
    model = classification.train_bayes(
        run.facts(), run.args.out, run.args.orientation, run.args.vocabulary_size
    )
    return model.classes.frame


@register_command("--out", "--from-stages", "--vocabulary-size")
def tune(run: Run) -> DataFrame:
    """Cross-validate the Naive Bayes minimum frequency thresholds and save the best model."""
    return classification.tune_bayes(
        run.facts(), run.args.out, run.args.vocabulary_size
    )


@register_command(*_QUERY_OPTIONS)
def predict(run: Run) -> DataFrame:
    """Predict the top genres for each query with the saved Naive Bayes model."""
    predictions_df = classification.predict_top_genres(
        run.saved_model(), run.texts(), run.lemmatizer()
    )
    return filter_by_scope(predictions_df, orientation=run.args.orientation)


@register_command(*_QUERY_OPTIONS, "--from-stages", "--vocabulary-size")
def classify_bayes(run: Run) -> DataFrame:
    """Train a Naive Bayes model and predict the top genres for each query."""
    return classification.classify_with_bayes(
        run.facts(),
        run.texts(),
        run.lemmatizer(),
        run.args.orientation,
        run.args.vocabulary_size,
    )


@register_command("--out", "--orientation", *_FOREST_OPTIONS, "--min-percent")
def train_forest(run: Run) -> DataFrame:
    """Train and save the random forest."""
    args, settings = run.args, run.forest_settings()
    forest = classification.train_forest(
        run.facts(), args.out, args.orientation, settings
    )
    return forest.features.vocabulary.frame


@register_command(
    "--out", "--orientation", *_FOREST_OPTIONS, "--min-percents", "--min-dfs"
)
def tune_forest(run: Run) -> DataFrame:
    """Cross-validate random forest frequency thresholds and save the best model per orientation."""
    args, settings = run.args, run.forest_settings()
    return classification.tune_forest(
        run.facts(),
        args.out,
        args.orientation,
        args.min_percents,
        args.min_dfs,
        settings,
    )


@register_command(*_QUERY_OPTIONS, "--tuned-for")
def predict_forest(run: Run) -> DataFrame:
    """Predict the top genres for each text with a saved random forest."""
    model_path = classification.get_forest_model_path(run.args.out, run.args.tuned_for)
    predictions_df = classification.classify_texts(
        BagForest.load(run.spark, model_path), run.texts()
    )
    return filter_by_scope(predictions_df, orientation=run.args.orientation)


@register_command(*_QUERY_OPTIONS, *_FOREST_OPTIONS, "--min-percent", "--label-file")
def classify_forest(run: Run) -> DataFrame:
    """Train a random forest and predict the top genres for each query."""
    return classification.classify_with_forest(
        run.reviews(),
        run.labels(),
        run.texts(),
        run.args.orientation,
        run.forest_settings(),
    )


@register_command(*_QUERY_OPTIONS, "--metric", "--genre", "--lemmas")
def match(run: Run) -> DataFrame:
    """Match queries against the stored training profiles."""
    args = run.args
    lemmatizer = run.lemmatizer() if run.args.lemmas else None
    return matching.match_queries(
        run.texts(), args.out, args.metric, args.orientation, args.genre, lemmatizer
    )


@register_command(*_STREAM_OPTIONS, "--review-folders")
def stream_annotations(run: Run) -> DataFrame:
    """Annotate review files with the lexicon as they arrive."""
    lexicon = inputs.lexicon(run.spark, run.args.data)
    if root := run.args.review_folders:
        job = annotation_streams.annotate_folders(
            run.spark, root, lexicon, run.args.out
        )
    else:
        job = annotation_streams.annotate_reviews(
            run.stream("review_files"), lexicon, run.args.out
        )
    return job.run(run.args.interval)


@register_command(*_STREAM_OPTIONS)
def stream_answers(run: Run) -> DataFrame:
    """Track the latest annotation service response for each file."""
    job = annotation_streams.track_latest_answers(
        run.stream("annotator_calls"), run.args.out
    )
    return job.run(run.args.interval)


@register_command(*_STREAM_OPTIONS)
def stream_health(run: Run) -> DataFrame:
    """Maintain hourly call and failure counts for the annotation service."""
    job = annotation_streams.watch_health(run.stream("annotator_calls"), run.args.out)
    return job.run(run.args.interval)


@register_command(*_STREAM_OPTIONS, "--label-file")
def stream_facts(run: Run) -> DataFrame:
    """Append facts from annotated reviews as they arrive."""
    reviews_df = run.stream("annotated_reviews")
    job = profiling_streams.append_facts(reviews_df, run.labels(), run.args.out)
    return job.run(run.args.interval)


@register_command(*_STREAM_OPTIONS)
def stream_profiles(run: Run) -> DataFrame:
    """Update profile statistics as facts arrive."""
    job = profiling_streams.maintain_profiles(
        run.stream("genre_mentions"), run.args.out
    )
    return job.run(run.args.interval)


@register_command(*_STREAM_OPTIONS)
def stream_matches(run: Run) -> DataFrame:
    """Update each query's best-matching stored profile as its texts arrive."""
    profiles_df = run.workspace().profiles.read(split="train")
    job = query_streams.track_best_matches(
        run.stream("query_texts"), profiles_df, run.args.out
    )
    return job.run(run.args.interval)


@register_command(*_STREAM_OPTIONS)
def stream_genres(run: Run) -> DataFrame:
    """Classify incoming texts with the saved Naive Bayes model."""
    job = query_streams.label_texts(
        run.stream("query_texts"), run.saved_model(), run.args.out
    )
    return job.run(run.args.interval)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmood", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        function=None
    )
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=handler)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.function is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    result_df = args.function(Run(spark or build_session(), args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
