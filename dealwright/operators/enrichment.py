"""Row-level enrichment with a user-supplied model, such as a sentiment scorer or a speech service."""

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Called once per task, on the executor; returns the function that is then called once per value.
ModelLoader = Callable[[], Callable[[str], Any]]

_CONVERTERS = {"double": float, "string": str}


def invoke_model(
    value: str | Column, load_model: ModelLoader, result_type: str
) -> Column:
    """Apply the model to each value and return a struct of its ``result`` or the ``error`` it raised.

    ``result_type`` is ``double`` or ``string``. Null values are not sent to the model. A model that cannot
    be loaded fails the job, since no row could succeed.
    """
    convert = _CONVERTERS[result_type]

    def predict_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()

        def try_predict(item: str | None) -> tuple:
            try:
                result = None if pd.isna(item) else model(item)
                return (None if result is None else convert(result)), None
            except Exception as error:
                return None, f"{type(error).__name__}: {error}"

        for batch in batches:
            yield pd.DataFrame(
                [try_predict(item) for item in batch],
                columns=["result", "error"],
                dtype=object,
            )

    # Mark the UDF non-deterministic so the optimizer never duplicates a call that may be slow or billable.
    return F.pandas_udf(
        predict_batches, f"result {result_type}, error string"
    ).asNondeterministic()(value)
