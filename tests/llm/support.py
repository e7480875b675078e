"""Small synthetic corpora and reference implementations of the operators' shared text helpers."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key block bucket rank count spans kept stratum weight position slot length start offset ids archive payload
    content cells digest score component_id n_shingles passages source_id good lane tail _slice _draw _salt
""".split()


def table(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from null-padded rows, adding columns that collide with the operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    )
    return df.repartition(3).select("*", *extra_columns)


def make_documents(spark, rows) -> DataFrame:
    return table(spark, SCHEMAS["documents"], rows)


def generate_words(seed, length: int) -> list[str]:
    """Generate random words so that different seeds do not share shingles."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 7)))
        for _ in range(length)
    ]


def mutate_words(words: list[str], *indices: int) -> list[str]:
    return [
        f"{word}x{index}" if index in indices else word
        for index, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def get_shingles(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }
