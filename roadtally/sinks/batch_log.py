"""Append-only sink for streaming output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtally.files import Folder
from roadtally.sinks import LoadId


class BatchLog:
    """An append-only log with one immutable subfolder per micro-batch.

    Each batch is written to a staging folder that readers ignore and then renamed, so a crash never
    exposes partial output and replaying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    @staticmethod
    def _name(load_id: LoadId) -> str:
        return f"{load_id.writer}/batch-{load_id.number:012d}"

    def append(self, df: DataFrame, load_id: LoadId) -> DataFrame:
        """Write the batch unless it already exists, and return the stored rows."""
        batch_folder = self._name(load_id)
        if not self.folder.has(batch_folder):
            staging_folder = f"_draft-{uuid.uuid4().hex}"
            df.select(*self.schema.names).write.format(self.file_format).save(
                self.folder / staging_folder
            )
            self.folder.publish(staging_folder, batch_folder)
        return self._read(self.folder / batch_folder)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self.folder.make(""))

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.load(
            path, self.file_format, self.schema, recursiveFileLookup="true"
        )
