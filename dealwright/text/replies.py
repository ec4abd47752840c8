"""Persistent response cache for slow or paid models, committed in batches during a run.

Responses are stored in ``model_replies``, keyed by model name and the SHA-256 of the text. Duplicate texts share one
model call within and across runs, and an interrupted run loses only the batch in progress.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.operators.evaluation import observe_metrics
from dealwright.operators.skew import skew_safe_join
from dealwright.sources.files import materialize
from dealwright.sources.warehouse import Warehouse

DEFAULT_NUM_BATCHES = 32

# Approximate minimum batch size. Small runs use fewer batches to avoid falling far below it.
MIN_PORTION_TEXTS = 250

_TABLE = "model_replies"


def text_digest(text: str) -> Column:
    """Return the hex-encoded SHA-256 of a text column's UTF-8 bytes, or null for null input."""
    return F.sha2(text, 256).alias("text_digest")


def digest_bytes(digest: str | Column = "text_digest") -> Column:
    """Convert a :func:`text_digest` to the binary column ``digest_bytes``, halving its shuffle size."""
    return F.unhex(digest).alias("digest_bytes")


@dataclass(frozen=True)
class CachedModel:
    """A model whose responses are cached in the warehouse under ``name``. Use a new name for each model version.

    ``ask`` takes ``(id, text)`` rows and returns each ``id`` with a ``sentiment`` or ``transcript``, plus an ``error``
    that is null on success. A run commits responses in up to ``portions`` batches, so a restart reprocesses at most
    about one batch. If Spark retries a task, that task's model calls are repeated.
    """

    warehouse: Warehouse
    name: str
    ask: Callable[[DataFrame], DataFrame]
    portions: int = DEFAULT_NUM_BATCHES

    def __post_init__(self) -> None:
        if not self.name or self.portions < 1:
            raise ValueError("a saved model needs a name and at least one portion")

    def replies(self) -> DataFrame:
        """Return the latest cached response or error for each text."""
        return self.warehouse.read(_TABLE).filter(F.col("model") == self.name)

    def with_replies(
        self, df: DataFrame, text: str, result: str, spread_by: str
    ) -> DataFrame:
        """Add the model's ``result`` and ``error`` for a text column, calling the model on cache misses.

        Null texts are skipped and previously failed texts are retried. ``spread_by`` names a column that distinguishes
        rows with the same text, to mitigate join skew.
        """
        self._ask_about_new(df.select(F.col(text).alias("text")).dropna())
        responses = self.replies().select(digest_bytes(), result, "error")
        keyed = df.select("*", digest_bytes(text_digest(text)))
        return skew_safe_join(
            keyed, responses, ["digest_bytes"], "left", spread_by=[spread_by]
        ).drop("digest_bytes")

    def _ask_about_new(self, texts: DataFrame) -> None:
        cached = self.replies()
        unique_texts = texts.groupBy(digest_bytes(text_digest("text"))).agg(
            F.first("text").alias("text")
        )
        uncached = unique_texts.join(
            cached.filter("error IS NULL").select(digest_bytes()),
            "digest_bytes",
            "left_anti",
        )
        uncached = uncached.select(text_digest("text"), "text")
        # Each batch is a digest range, so sorting lets it read only a contiguous section of each file.
        pending, observation = observe_metrics(
            uncached.sortWithinPartitions("text_digest"), texts="count(*)"
        )
        pending = materialize(pending)
        if not (
            num_batches := min(
                self.portions, ceil(observation.get["texts"] / MIN_PORTION_TEXTS)
            )
        ):
            return
        metadata = {
            "model": F.lit(self.name),
            "attempt": F.lit((cached.agg(F.max("attempt")).first()[0] or 0) + 1),
        }
        cores = self.warehouse.spark.sparkContext.defaultParallelism
        enough_files = len(pending.inputFiles()) >= cores
        for low, high in pairwise(
            [*(f"{i * 2**32 // num_batches:08x}" for i in range(num_batches)), "g"]
        ):
            batch = pending.filter(f"text_digest >= '{low}' AND text_digest < '{high}'")
            responses = self.ask(
                (
                    batch if enough_files else batch.repartition(cores, "text_digest")
                ).toDF("id", "text")
            )
            self.warehouse.put(
                _TABLE,
                responses.withColumnRenamed("id", "text_digest").withColumns(metadata),
            )
