"""The statement feed: one MySQL upsert per notification, executed downstream to increment its counter."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.counters.daily import COUNTER_COLUMNS, counter_key
from roadtally.ingest.notifications import ARRIVAL_ORDER
from roadtally.operators.lineage import evaluate_once

COUNTER_TABLE = "notification_counters"

# The upsert template and the columns for its placeholders. Downstream consumers expect this exact text.
_UPSERT_TEMPLATE = (
    "insert into {table}(vclid,datetime,type,amount,flag,GJ)values('%s','%s','%s',1,'%s','%s')"
    " on  DUPLICATE key update amount=amount+1"
)
_VALUE_COLUMNS = ("vclid", "datetime", "type", "flag", "gj")

_ESCAPED_CHARS = ("\\", "'")
_QUOTED_TEXT_PATTERN = r"((?:[^'\\]++|''|\\\\)*+)"


def _split_template(table: str) -> list[str]:
    if not re.fullmatch(r"[\w.]+", table):
        raise ValueError(f"{table!r} is not a plain table name")
    return _UPSERT_TEMPLATE.format(table=table).split("%s")


def _escape(text: Column) -> Column:
    for character in _ESCAPED_CHARS:
        text = F.replace(text, F.lit(character), F.lit(character * 2))
    return text


def _unescape(text: Column) -> Column:
    for character in _ESCAPED_CHARS:
        text = F.replace(text, F.lit(character * 2), F.lit(character))
    return text


def render_statements(
    notifications: DataFrame, table: str = COUNTER_TABLE
) -> DataFrame:
    """Render an upsert `statement` for each valid notification, escaping values to prevent SQL injection."""
    prefix, *fragments = _split_template(table)
    parts = [
        part
        for name, sql in zip(_VALUE_COLUMNS, fragments)
        for part in (_escape(F.col(name)), F.lit(sql))
    ]
    statement = F.concat(F.lit(prefix), *parts).alias("statement")
    return notifications.withColumn("flag", counter_key()).select(
        "feed", *ARRIVAL_ORDER, statement
    )


def parse_statements(statements: DataFrame, table: str = COUNTER_TABLE) -> DataFrame:
    """Extract the values from each `statement` without executing it. Reject non-matching text as `bad_statement`."""
    pattern = (
        r"\A"
        + _QUOTED_TEXT_PATTERN.join(rf"\Q{sql}\E" for sql in _split_template(table))
        + r"\z"
    )
    error = F.when(F.col("statement").rlike(pattern), None).otherwise("bad_statement")
    values = (
        F.when(
            F.isnull("error"), _unescape(F.regexp_extract("statement", pattern, group))
        ).alias(name)
        for group, name in enumerate(_VALUE_COLUMNS, start=1)
    )
    payload = F.expr("IF(error IS NULL, NULL, statement) AS payload")
    return (
        evaluate_once(statements, error=error)
        .select("*", payload, *values)
        .drop("statement")
    )


def count_statements(parsed: DataFrame) -> DataFrame:
    """Count valid statements per `flag`, taking the other columns from the earliest arrival."""
    first_values = F.min_by(
        F.struct("vclid", "datetime", "type", "gj"), F.struct(*ARRIVAL_ORDER)
    )
    counts = parsed.groupBy("flag").agg(
        first_values.alias("first"), F.count("*").alias("amount")
    )
    return counts.select("flag", "first.*", "amount").select(*COUNTER_COLUMNS, "gj")
