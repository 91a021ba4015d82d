"""Annotate texts with a Python model or a hosted service, called once per text."""

import re
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmood.operators.annotation import ANNOTATED, FAILED, MAX_ATTEMPTS, Annotator
from reelmood.schemas import ANSWER_TYPE
from reelmood.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A model returns (name, score, magnitude) for each entity in a text, or raises on failure.
Model = Callable[[str], Iterable[tuple[str, float, float]]]

_RESULT_SCHEMA = (
    f"entities {ANSWER_TYPE}, state string, attempts int, last_error string"
)


def model_annotator(
    load_model: Callable[[], Model],
    max_tries: int = MAX_ATTEMPTS,
    retry_delay: float = 1.0,
    calls_per_task: int = 1,
    max_tasks: int | None = None,
) -> Annotator:
    """Create an annotator backed by a model that `load_model` builds once per task.

    Each text is attempted up to `max_tries` times, `retry_delay` seconds apart. If every attempt
    fails, the row is marked as failed and the job continues. Each task runs `calls_per_task`
    concurrent calls, which helps network-bound models. Setting `max_tasks` caps total concurrency
    at `max_tasks * calls_per_task`. Results are materialized eagerly so that downstream actions
    cannot call the model again.
    """

    def annotate(texts: DataFrame) -> DataFrame:
        texts = texts.drop("entities")
        if max_tasks:
            texts = texts.repartition(max_tasks)
        result_schema = StructType.fromDDL(_RESULT_SCHEMA)
        result_arrow_schema = to_arrow_schema(result_schema)

        def annotate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            call_model = partial(
                _call_with_retries, load_model(), max_tries, retry_delay
            )
            with ThreadPoolExecutor(calls_per_task) as pool:
                for batch in batches:
                    rows = list(pool.map(call_model, batch["body"].to_pylist()))
                    results = pa.RecordBatch.from_pylist(rows, result_arrow_schema)
                    passthrough = batch.drop_columns(["body"])
                    yield pa.RecordBatch.from_arrays(
                        passthrough.columns + results.columns,
                        passthrough.column_names + results.column_names,
                    )

        output_schema = StructType(
            texts.drop("body").schema.fields + result_schema.fields
        )
        return materialize(texts.mapInArrow(annotate_partition, output_schema))

    return annotate


def _call_with_retries(
    model: Model, max_tries: int, retry_delay: float, text: str | None
) -> dict:
    """Call the model until it succeeds or `max_tries` attempts have failed."""
    result = {
        "entities": None,
        "state": FAILED,
        "attempts": max_tries,
        "last_error": None,
    }
    for attempt in range(1, max_tries + 1):
        try:
            entities = [_to_raw_entity(*entity) for entity in model(text)]
        except Exception as error:
            result["last_error"] = f"{type(error).__name__}: {error}"
            if attempt < max_tries:
                time.sleep(retry_delay)
        else:
            return {
                **result,
                "entities": entities,
                "state": ANNOTATED,
                "attempts": attempt,
            }
    return result


def _to_raw_entity(name: object, score: object, magnitude: object) -> dict:
    sentiment = {"score": str(score), "magnitude": str(magnitude)}
    return {"name": None if name is None else str(name), "sentiment": sentiment}


def load_phrase_model() -> Model:
    """Return a rule-based model that needs no files or network and is a template for real ones.

    The phrase between a determiner and a linking verb is extracted as an entity, and the rest of
    the clause is scored against a small sentiment lexicon. Like a hosted service, the model
    rejects blank text.
    """
    clause_pattern = re.compile(
        r"\b(?:the|that|this)\s+((?:[^\s.!?;]+\s+){1,4}?)"
        r"(?:is|are|was|were|felt|got|seems|seemed|came)\b([^.!?;\n]*)",
        re.IGNORECASE,
    )
    words_by_polarity = {
        1.0: "brilliant excellent great superb wonderful",
        0.5: "decent fair fine fun good lively warm",
        -0.5: "bad dull flat muddled slow thin uneven weak",
        -1.0: "awful dreadful tedious terrible unbearable",
    }
    lexicon = {
        word: p for p, words in words_by_polarity.items() for word in words.split()
    }

    def extract_entities(text: str) -> Iterator[tuple[str, float, float]]:
        if not text or text.isspace():
            raise ValueError("the text is blank")
        for name, predicate in clause_pattern.findall(text):
            scores = [
                lexicon[w]
                for w in re.findall("[a-z]+", predicate.lower())
                if w in lexicon
            ]
            yield name.strip(), sum(scores) / max(len(scores), 1), sum(map(abs, scores))

    return extract_entities
