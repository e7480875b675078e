"""JDBC sink for daily counters."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.sinks import LoadId
from roadtally.sources.jdbc import JdbcTable


class JdbcCounters:
    """Upserts counts into a database table exactly once, using SQL portable across MySQL, SQL Server and Derby.

    Executors write the increments to `<table>_staging` in parallel. A single transaction then records the load
    in `<table>_loads` and applies all increments. Both tables must already exist:

        <table>_staging: the counter columns and attempt CHAR(32), with an index on (attempt, flag)
        <table>_loads: writer VARCHAR(64), load_no BIGINT, PRIMARY KEY (writer, load_no)

    Counter keys must match exactly, so the `flag` column needs a binary collation.
    """

    def __init__(self, spark: SparkSession, table: JdbcTable):
        self.spark = spark
        self.table = table
        self._staging = f"{table.name}_staging"
        self._loads = f"{table.name}_loads"

    def read(self) -> DataFrame:
        df = self.table.read(self.spark)
        return df.toDF(*map(str.lower, df.columns))

    def holds(self, load_id: LoadId) -> bool:
        loads_df = JdbcTable(self.table.url, self._loads, self.table.options).read(
            self.spark
        )
        return not loads_df.filter(
            (F.col("writer") == load_id.writer) & (F.col("load_no") == load_id.number)
        ).isEmpty()

    def add(self, counts_df: DataFrame, load_id: LoadId) -> None:
        """Upsert counts by `flag`. Existing rows have `amount` incremented and their other columns left unchanged."""
        if self.holds(load_id):
            return
        attempt_id = uuid.uuid4().hex
        staging_df = counts_df.withColumn("attempt", F.lit(attempt_id))
        staging_df.write.jdbc(
            self.table.url, self._staging, "append", dict(self.table.options)
        )

        # A retried task may have staged its rows twice, so deduplicate with MAX and DISTINCT.
        target_table = self.table.name
        columns = ", ".join(counts_df.columns)
        staging_clause = f"FROM {self._staging} s WHERE s.attempt = ?"
        self._transaction(
            (
                f"INSERT INTO {self._loads} (writer, load_no) VALUES (?, {load_id.number:d})",
                [load_id.writer],
            ),
            (
                f"UPDATE {target_table}"
                f" SET amount = amount + (SELECT MAX(s.amount) {staging_clause} AND s.flag = {target_table}.flag)"
                f" WHERE flag IN (SELECT s.flag {staging_clause})",
                [attempt_id, attempt_id],
            ),
            (
                f"INSERT INTO {target_table} ({columns}) SELECT DISTINCT {columns} {staging_clause}"
                f" AND NOT EXISTS (SELECT 1 FROM {target_table} c WHERE c.flag = s.flag)",
                [attempt_id],
            ),
            (f"DELETE FROM {self._staging} WHERE attempt = ?", [attempt_id]),
        )

    def _transaction(self, *statements: tuple[str, Sequence[str]]) -> None:
        java = self.spark._jvm.java
        connection_properties = java.util.Properties()
        for option, value in self.table.options.items():
            connection_properties.setProperty(option, value)
        connection = java.sql.DriverManager.getConnection(
            self.table.url, connection_properties
        )
        try:
            connection.setAutoCommit(False)
            for sql, parameters in statements:
                statement = connection.prepareStatement(sql)
                for position, value in enumerate(parameters, start=1):
                    statement.setString(position, value)
                statement.executeUpdate()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
