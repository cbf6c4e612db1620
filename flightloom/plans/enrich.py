"""Run language model inference on descriptions of alerts, delays, schedules and maintenance.

No model is bundled: this job is for teams that supply their own, and ``operators.narratives``
covers the same four tasks without one. Model calls dominate the cost, so prompts are deduplicated
and replies are cached across runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightloom.feeds import ALERTS, EVENTS, FLIGHTS, MAINTENANCE
from flightloom.operators import narratives
from flightloom.operators.cleanse import CleanFeedProvider
from flightloom.operators.frames import with_labels, union_all
from flightloom.operators.narratives import SOURCE_TEXT_COLUMN
from flightloom.operators.skew import salted_join
from flightloom.sources.scratch import materialize
from flightloom.sources.store import Store

INSTRUCTIONS = {
    "summary": "Summarise this alert.",
    "sentiment": "Rate the tone of this text with one number from -1 to 1.",
    "translation": "Translate this text from English to French.",
    "answer": f"Answer from this text alone: {narratives.ISSUE_QUESTION}",
}

PROMPTS_PER_TASK = 2_000
"""Partitions are sized by prompt count rather than bytes, so a lost executor wastes few model calls."""

_REPLIES = "model_replies"
_REPLY_SCHEMA = "prompt_id binary, reply string"


@dataclass(frozen=True)
class LanguageModel:
    """A user-supplied language model for batch inference.

    ``load`` runs once per Python worker and returns a function that maps prompts to replies.
    ``name`` is part of the reply cache key, so change it whenever the model changes.
    """

    name: str
    load: Callable[[], Callable[[list[str]], Sequence[str]]]
    batch_size: int = 32

    def reply_to(self, prompt: Column) -> Column:
        """Return the model's reply to each prompt, computed in batches on the executors."""
        load_model = self.load

        def make_predictor():
            model = load_model()
            return lambda prompts: np.array(model(prompts.tolist()), dtype=object)

        return predict_batch_udf(
            make_predictor, return_type=StringType(), batch_size=self.batch_size
        )(prompt)


def _build_requests(read_clean: CleanFeedProvider) -> DataFrame:
    """Return each description with its ``task`` and the ``subject_id`` of its source row."""
    descriptions = {
        "summary": narratives.describe_alerts(read_clean(ALERTS), read_clean(FLIGHTS)),
        "sentiment": narratives.describe_delay_reasons(read_clean(EVENTS)),
        "translation": narratives.describe_schedules(read_clean(FLIGHTS)),
        "answer": narratives.describe_maintenance(read_clean(MAINTENANCE)),
    }
    return union_all(
        with_labels(
            df.select(F.col(df.columns[0]).alias("subject_id"), SOURCE_TEXT_COLUMN),
            task=task,
        )
        for task, df in descriptions.items()
    )


def enrich(
    reply_store: Store, read_clean: CleanFeedProvider, model: LanguageModel
) -> DataFrame:
    """Return every description with the model's ``reply``, which is null if the source text is null."""
    instructions = F.map_from_arrays(
        F.lit([*INSTRUCTIONS]), F.lit([*INSTRUCTIONS.values()])
    )
    prompt = F.concat(instructions[F.col("task")], F.lit("\n\n"), SOURCE_TEXT_COLUMN)
    prompt_id = F.unhex(F.sha2(F.concat(F.lit(f"{model.name}\n"), prompt), 256))
    requests = materialize(
        _build_requests(read_clean).withColumn("prompt_id", prompt_id), "requests"
    )

    with reply_store.commit() as commit:
        distinct_prompts = (
            requests.select("prompt_id", prompt.alias("prompt")).dropna().distinct()
        )
        cached_replies = commit.read(_REPLIES, _REPLY_SCHEMA)
        new_prompts = materialize(
            distinct_prompts.join(cached_replies, "prompt_id", "left_anti"), "prompts"
        )
        if num_prompts := new_prompts.count():
            num_partitions = max(
                num_prompts // PROMPTS_PER_TASK,
                reply_store.spark.sparkContext.defaultParallelism,
            )
            reply = model.reply_to(F.col("prompt")).alias("reply")
            commit.append(
                _REPLIES,
                new_prompts.repartition(num_partitions).select("prompt_id", reply),
            )

    all_replies = reply_store.read(_REPLIES, _REPLY_SCHEMA)
    return salted_join(requests, all_replies, "prompt_id", "left").drop("prompt_id")
