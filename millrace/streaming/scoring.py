"""Flag live readings that deviate from their sensor's historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.condition.baselines import OUTLIER_SDS, z_score
from millrace.operators.joins import join_lookup
from millrace.schemas import READING_KEY, SERIES_KEY, TOPIC_POSITION, TableSchema
from millrace.sources.tables import KeyedTable, Table
from millrace.streaming.consumer import Consumer

FLAGGED_READINGS = TableSchema(
    columns={
        "topic_partition": "int",
        "topic_offset": "bigint",
        "device_id": "bigint",
        "sensor_type": "string",
        "event_time": "timestamp_ntz",
        "sensor_val": "double",
        "baseline_mean": "double",
        "baseline_sd": "double",
        "z_score": "double",
    },
    key=TOPIC_POSITION,
    time_column="event_time",
)


def start_baseline_scoring(
    consumer: Consumer, baselines: Table, outliers: KeyedTable
) -> StreamingQuery:
    """Append z-score outliers. Baselines are reloaded for every batch, so they can be refreshed."""

    def score_batch(batch_df: DataFrame) -> None:
        scored = join_lookup(batch_df, baselines.read(), SERIES_KEY).withColumn(
            "z_score", z_score()
        )
        outliers.insert_new(scored.filter(F.abs("z_score") > OUTLIER_SDS))

    readings = consumer.readings().select(*TOPIC_POSITION, *READING_KEY, "sensor_val")
    return consumer.start("baseline-scoring", readings, score_batch)
