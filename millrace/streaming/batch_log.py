"""A log of every row that a stream emits."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.console import log_preview
from millrace.sources.files import StoragePath
from millrace.streaming.consumer import Consumer, batch_number

log = logging.getLogger(__name__)

JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class BatchLog:
    """A sink where executors write each batch to its own directory, as JSON Lines by default.

    Each directory is committed as a whole and only once, so a restart does not duplicate rows,
    even if they have no key.
    """

    spark: SparkSession
    path: str
    file_format: str = "json"

    @classmethod
    def of(cls, consumer: Consumer) -> BatchLog:
        """Return the consumer's log, stored with the checkpoint that defines its batch IDs."""
        return cls(consumer.spark, f"{consumer.checkpoint}/log")

    def __call__(self, df: DataFrame) -> None:
        root = StoragePath.of(self.spark, self.path)
        batch_dir = root / f"batch-{batch_number():010d}"
        staging_dir = root / f"_{uuid.uuid4().hex}"
        if not batch_dir.exists():
            df.write.options(**JSON_WRITE_OPTIONS).save(
                str(staging_dir), self.file_format
            )
            staging_dir.rename(batch_dir)
        log.info("all rows of this batch are in %s; the first are:", batch_dir)
        log_preview(df)

    def read(self, schema: StructType | str) -> DataFrame:
        StoragePath.of(self.spark, self.path).make_folder()
        reader = self.spark.read.options(
            **JSON_WRITE_OPTIONS, recursiveFileLookup="true"
        )
        return reader.load(self.path, self.file_format, schema)
