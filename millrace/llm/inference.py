"""Run batch inference with a trained model on the text of every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from millrace.llm.corpus import text_or_empty
from millrace.llm.memory import release_memory
from millrace.llm.texts import Texts, text_slices
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def predict_from_text(
    spark: SparkSession, model: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply ``model`` to bounded batches of ``text``, giving a column of SQL type ``return_type``.

    The model is broadcast, so its size must not grow with the data. Invalid UTF-8 is converted to
    replacement characters before being passed to the model.
    """
    # A plain broadcast pickles the model's classes by reference, and executors may not have them.
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        predict = cloudpickle.loads(broadcast_model.value)
        for batch in batches:
            yield pa.concat_arrays(
                [predict(Texts.of(batch[chunk])) for chunk in text_slices(batch)]
            )
        release_memory()

    return arrow_udf(predict_batches, return_type)(make_valid_utf8(text_or_empty()))
