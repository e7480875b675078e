"""JDBC source for relational database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """A table or view at a JDBC URL. `options` are Spark's JDBC options, including credentials."""

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Filters and column projections are pushed down to the database."""
        return spark.read.jdbc(self.url, self.name, properties=dict(self.options))
