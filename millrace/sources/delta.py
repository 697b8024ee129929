"""Tables in Delta format, for clusters that have the Delta Lake connector."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.times import MICROSECOND, in_range, on_dates
from millrace.operators.keys import conform_to_schema
from millrace.schemas import TableSchema
from millrace.scratch import materialize
from millrace.sources.files import StoragePath


class DeltaTable:
    """A date-partitioned Delta table. Its transaction log makes every write atomic and isolated."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSchema):
        self.spark = spark
        self.layout = layout
        self.root = StoragePath.of(spark, path)

    def __str__(self) -> str:
        return f"delta.`{self.root}`"

    def check_reachable(self) -> None:
        self.read()

    def exists(self) -> bool:
        return (self.root / "_delta_log").exists()

    def create(self) -> None:
        self._write(self.spark.createDataFrame([], self.layout.ddl), "ignore")

    def read(self) -> DataFrame:
        return self._load().select(*self.layout.columns)

    def extract(self) -> DataFrame:
        version = self.spark.sql(f"DESCRIBE HISTORY {self} LIMIT 1").first()["version"]
        return self._load(versionAsOf=str(version)).select(*self.layout.columns)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        date_filter = col(self.layout.date_column).between(
            start.date(), (end - MICROSECOND).date()
        )
        df = self._load().filter(
            date_filter & in_range(self.layout.time_column, start, end)
        )
        return df.select(*self.layout.columns)

    def overwrite(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def replace_dates(self, days: Sequence[date | None], df: DataFrame) -> None:
        date_col = self.layout.date_column
        predicates = [
            f"{date_col} = DATE'{day}'" if day else f"{date_col} IS NULL"
            for day in days
        ]
        if predicates:
            replacement_df = df.filter(on_dates(self.layout.time_column, days))
            self._write(
                replacement_df, "overwrite", replaceWhere=" OR ".join(predicates)
            )

    def insert_new(self, df: DataFrame) -> None:
        self._merge(df, "WHEN NOT MATCHED THEN INSERT *")

    def upsert(self, df: DataFrame) -> None:
        self._merge(df, "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")

    def delete_before(self, cutoff: datetime) -> None:
        predicate = (
            f"{self.layout.time_column} < TIMESTAMP_NTZ'{cutoff.isoformat(' ')}'"
        )
        self.spark.sql(f"DELETE FROM {self} WHERE {predicate}")

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("delta").load(str(self.root), **options)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        partition_cols = list(self.layout.partitions)
        writer = (
            conform_to_schema(df, self.layout)
            .hint("rebalance", *partition_cols)
            .write.options(**options)
        )
        writer.format("delta").mode(mode).partitionBy(partition_cols).save(
            str(self.root)
        )

    def _merge(self, df: DataFrame, clauses: str) -> None:
        """Merge by key, with partition filters to avoid scans and conflicts in other partitions."""
        source_df = conform_to_schema(materialize(df), self.layout)
        conditions = [f"stored.{name} = fresh.{name}" for name in self.layout.key]
        for name in self.layout.partitions:
            partition_values = (
                source_df.select(col(name).cast("string")).dropna().distinct().collect()
            )
            in_list = ", ".join(f"'{value}'" for (value,) in partition_values)
            conditions.append(f"stored.{name} IN ({in_list or 'NULL'})")
        merge_condition = " AND ".join(conditions)
        self.spark.sql(
            f"MERGE INTO {self} stored USING {{fresh}} fresh ON {merge_condition} {clauses}",
            fresh=source_df,
        )
