"""Tests for stored tables, batch logs, run folders and the database connectors."""

import re
import uuid

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from roadtally import files
from roadtally.operators.folding import MergeRule
from roadtally.sinks import LoadId, stored_table
from roadtally.sinks.batch_log import BatchLog
from roadtally.sinks.jdbc import JdbcCounters
from roadtally.sinks.runs import get_latest_run_folder, new_run
from roadtally.sinks.stored_table import StoredTable
from roadtally.sources.jdbc import JdbcTable
from roadtally.sources.streams import from_kafka_records
from roadtally.sources.tables import COUNTER_SCHEMA, read_table
from tests.support import START, get_query_plan, collect_sorted_tuples


def open_partitioned_table(spark, folder) -> StoredTable:
    return StoredTable(
        spark, str(folder), "id bigint, note string", F.expr("id DIV 10")
    )


def make_notes(spark, first_id: int, last_id: int, note: str):
    return spark.range(first_id, last_id + 1).withColumn("note", F.lit(note))


def count_rows_written(folder) -> list[int]:
    """Return the number of rows written by each table update."""
    update_folders = sorted(folder.glob("data/*"))
    return [
        sum(
            pq.read_metadata(file).num_rows for file in update_folder.rglob("*.parquet")
        )
        for update_folder in update_folders
    ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = open_partitioned_table(spark, tmp_path)
    table.append(make_notes(spark, 8, 11, "old"), LoadId("writer", 0))
    updates_df = make_notes(spark, 11, 12, "new")
    table.merge(
        updates_df,
        lambda target_df, source_df: target_df.join(source_df, "id", "left_anti").union(
            source_df
        ),
        LoadId("writer", 1),
    )
    expected = [(8, "old"), (9, "old"), (10, "old"), (11, "new"), (12, "new")]
    assert collect_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == expected
    assert sorted(path.name for path in tmp_path.glob("data/*/part=*")) == [
        "part=0",
        "part=1",
        "part=1",
    ]


@pytest.mark.parametrize("key", ["id", "time"])
def test_lookup_pushes_down_key_filter_to_sorted_files(spark, tmp_path, key):
    def make_rows(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id", "timestamp_seconds(1700000000 + id) AS time"
        )

    table = StoredTable(spark, str(tmp_path), "id bigint, time timestamp", sort_by=key)
    table.append(make_rows(0, 200_000), LoadId("stream"))
    matched_df = table.matching(
        make_rows(5, 8).union(make_rows(199_999, 200_002)), [key]
    )
    assert sorted(row.id for row in matched_df.collect()) == [5, 6, 7, 199_999]
    assert re.search(
        rf"PushedFilters: \[(IsNotNull\({key}\), )?(In|Or)\(",
        get_query_plan(matched_df),
    )
    ids_per_file = [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)


def test_append_is_idempotent_per_writer_across_restarts(spark, tmp_path):
    for load_id in [
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("b", 0),
    ]:
        open_partitioned_table(spark, tmp_path).append(
            make_notes(spark, 1, 1, f"{load_id.writer}{load_id.number}"), load_id
        )
    assert collect_sorted_tuples(
        open_partitioned_table(spark, tmp_path).read(), "note"
    ) == [("a0",), ("a1",), ("b0",)]


def test_concurrent_writer_fails_to_prevent_lost_update(spark, tmp_path):
    first_writer = open_partitioned_table(spark, tmp_path)
    second_writer = open_partitioned_table(spark, tmp_path)
    first_writer.append(make_notes(spark, 1, 1, "first"), LoadId("a"))
    with pytest.raises(FileExistsError):
        second_writer.append(make_notes(spark, 2, 2, "second"), LoadId("b"))
    assert collect_sorted_tuples(open_partitioned_table(spark, tmp_path).read()) == [
        (1, "first")
    ]


def test_compaction_deletes_only_stale_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(stored_table, "READABLE_VERSIONS", 0)
    open_partitioned_table(spark, tmp_path).append(
        make_notes(spark, 0, 0, "earlier run"), LoadId("a", 0)
    )
    previous_run_paths = set(tmp_path.rglob("*"))
    table = open_partitioned_table(spark, tmp_path)
    for load_number in range(1, 6):
        table.append(
            make_notes(spark, load_number, load_number, "this run"),
            LoadId("a", load_number),
        )
    assert open_partitioned_table(spark, tmp_path).read().count() == 6
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("data/*"))) == 2


def test_returns_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_MERGE", 2)
    table = StoredTable(
        spark,
        str(tmp_path),
        "id bigint, note string",
        fold=MergeRule(["id"]),
        sort_by="id",
    )
    table.append(make_notes(spark, 1, 3, "z"), LoadId("a", 0))
    table.append(make_notes(spark, 2, 3, "y"), LoadId("a", 1))
    assert collect_sorted_tuples(table.matching(spark.range(3), ["id"])) == [
        (1, "z"),
        (2, "y"),
    ]
    table.append(make_notes(spark, 3, 3, "x"), LoadId("a", 2))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.unfolded(), "id", "note")
        == [(1, "z"), (2, "y"), (3, "x")]
    )


def test_batch_log_ignores_replayed_and_failed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint, note string")
    log.append(make_notes(spark, 1, 1, "first"), LoadId("stream", 0))
    log.append(make_notes(spark, 1, 1, "replayed"), LoadId("stream", 0))
    with pytest.raises(Exception, match="broken"):
        log.append(
            spark.range(9).selectExpr(
                "id", "IF(id < 8, '', raise_error('broken')) AS note"
            ),
            LoadId("stream", 1),
        )
    assert collect_sorted_tuples(log.read()) == [(1, "first")]


def test_get_latest_run_folder_returns_last_successful_run(spark, tmp_path):
    for note in ("first", "second"):
        with new_run(spark, str(tmp_path)) as run:
            run.write_table("notes", make_notes(spark, 1, 1, note))
    with pytest.raises(KeyError), new_run(spark, str(tmp_path)) as run:
        run.write_table("notes", make_notes(spark, 1, 1, "failed"))
        raise KeyError
    assert collect_sorted_tuples(
        spark.read.parquet(get_latest_run_folder(spark, str(tmp_path)) / "notes")
    ) == [(1, "second")]


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert files.create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_folder(spark)


def test_converts_kafka_records_to_feed_rows_in_offset_order(spark):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    kafka_df = spark.createDataFrame(
        [
            ("t", 0, 2**40 + 1, START, b"k", b"late"),
            ("t", 9, 2**40, START, None, b"early"),
        ],
        schema,
    )
    rows = collect_sorted_tuples(from_kafka_records(kafka_df, "telemetry"))
    assert [row[1:] for row in rows] == [(START, None, "early"), (START, "k", "late")]
    assert collect_sorted_tuples(
        from_kafka_records(kafka_df, "statements"), "statement"
    ) == [("early",), ("late",)]


@pytest.fixture
def database(spark, tmp_path):
    """Provide a function that runs setup SQL and returns the JDBC URL of an in-memory Derby database in the test JVM."""
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"

    def init_database(*statements: str) -> str:
        connection = java.sql.DriverManager.getConnection(url)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.close()
        return url

    return init_database


def test_jdbc_counter_loads_are_atomic_and_idempotent(spark, database):
    columns = "flag VARCHAR(40), vclid VARCHAR(20), datetime VARCHAR(10), type VARCHAR(2), amount BIGINT"
    url = database(
        f"CREATE TABLE counters ({columns} CHECK (amount < 100))",
        f"CREATE TABLE counters_staging ({columns}, attempt CHAR(32))",
        "CREATE TABLE counters_loads (writer VARCHAR(64), load_no BIGINT, PRIMARY KEY (writer, load_no))",
        "INSERT INTO counters VALUES ('twin', 'a', 'day', 'HB', 1), ('twin', 'a', 'day', 'HB', 2)",
    )
    counters = JdbcCounters(spark, JdbcTable(url, "counters"))

    def make_counts(**amounts):
        return spark.createDataFrame(
            [(flag, "o'k", "day", "FC", amount) for flag, amount in amounts.items()],
            COUNTER_SCHEMA,
        )

    with pytest.raises(Py4JJavaError):
        counters.add(make_counts(twin=10, new=500), LoadId("stream", 0))
    for _ in range(2):
        counters.add(make_counts(twin=10, new=5), LoadId("stream", 0))
    stored_rows = collect_sorted_tuples(counters.read(), "flag", "vclid", "amount")
    assert stored_rows == [("new", "o'k", 5), ("twin", "a", 11), ("twin", "a", 12)]
