"""Table schemas and validated loading.

Tables are addressed by name inside a tables directory; each is a Parquet
file or directory named ``<name>.parquet`` (or ``<name>``).  Loading checks
that the required columns exist with the declared types, so a job fails
early on a malformed input instead of producing wrong output later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from castdesk.sources.store import TableStore, lasting_root

# Declared schema of every table the jobs read or write.
SCHEMAS: dict[str, T.StructType] = {
    "programs": T.StructType([
        T.StructField("program", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "podcasts": T.StructType([
        T.StructField("podcast", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("date", T.DateType()),
    ]),
    "transcripts": T.StructType([
        T.StructField("podcast", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text_en", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "articles": T.StructType([
        T.StructField("podcast", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("article", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("episode", T.StringType()),
    ]),
    "sentiment": T.StructType([
        T.StructField("podcast", T.StringType()),
        T.StructField("positive", T.StringType()),
        T.StructField("negative", T.StringType()),
        T.StructField("neutral", T.StringType()),
    ]),
    "sentiment_analysis": T.StructType([
        T.StructField("podcast", T.StringType()),
        T.StructField("positive", T.StringType()),
        T.StructField("negative", T.StringType()),
        T.StructField("neutral", T.StringType()),
        T.StructField("analysis_res", T.StringType()),
    ]),
    "podcastsummaries": T.StructType([
        T.StructField("podcast", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "newest": T.StructType([
        T.StructField("podcast", T.StringType()),
        T.StructField("program", T.StringType()),
    ]),
    "image_catalog": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("caption", T.StringType()),
    ]),
    "model_replies": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("podcast", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("section_no", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("replied_at", T.TimestampType()),
    ]),
}

# Columns a job cannot run without; other declared columns are optional.
REQUIRED: dict[str, tuple[str, ...]] = {
    "programs": ("program", "name"),
    "podcasts": ("podcast", "program", "date"),
    "transcripts": ("podcast", "id", "text_en", "ingested_at"),
    "articles": ("podcast", "headline", "article", "image", "episode"),
    "sentiment": ("podcast", "positive", "negative", "neutral"),
    "sentiment_analysis": ("podcast", "positive", "negative", "neutral", "analysis_res"),
    "podcastsummaries": ("podcast", "type", "text"),
    "newest": ("podcast", "program"),
    "image_catalog": ("image_id", "url", "caption"),
    "model_replies": ("reply_id", "podcast", "task", "section_no", "attempt",
                      "reply", "error", "replied_at"),
}


class SchemaError(ValueError):
    """A table lacks a required column or holds it with another type."""


def validate(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name``.

    Returns ``df`` projected to the declared columns (in declared order) so
    that later operators never depend on extra columns, and Catalyst can
    prune everything else at the scan.
    """
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    actual = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for column in REQUIRED[name]:
        field = actual.get(column)
        if field is None:
            raise SchemaError(f"table {name!r} has no column {column!r}")
        if field.dataType != declared[column]:
            raise SchemaError(
                f"table {name!r} column {column!r} is {field.dataType.simpleString()}, "
                f"expected {declared[column].simpleString()}")
        columns.append(df[field.name].alias(column))
    return df.select(*columns)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` and validate it."""
    return validate(spark.read.parquet(table_path(tables_dir, name)), name)


class Tables:
    """Lazy accessor for the tables of one tables directory.

    ``Tables(spark, path).podcasts`` reads and validates ``podcasts`` on first
    use; nothing is scanned until an action runs.  A table that a job has stored
    in the session's lasting store is read there.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            root = lasting_root(self.spark, self.tables_dir)
            if root and (store := TableStore(self.spark, root)).exists(name):
                self._cache[name] = validate(store.read(name), name)
            else:
                self._cache[name] = load_table(self.spark, self.tables_dir, name)
        return self._cache[name]
