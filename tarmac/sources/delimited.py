"""CSV exports read as text, with unreadable records set apart.

Columns are all text, so no value is bent by a guessed type. A record whose number of fields
isn't that of the declared columns is neither dropped nor padded: its own text is kept in a
column of its own, for someone to mend.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.sources.stages import checkpoint_stage

BROKEN = "broken_record"
#: Stands for quoted empty text while a file is read; a private character that no text holds.
_EMPTY = "\ue000"


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str], broken: str = BROKEN) -> DataFrame:
    """Every record of the CSV files in ``path``, which begin with a header line.

    Fields may be quoted and then hold commas, doubled quotes and line breaks. An empty field is
    NULL, a quoted empty one is empty text. Readable records have NULL in ``broken``; broken ones
    have their text as written there and NULL in all ``columns``.
    """
    schema = StructType([StructField(c, StringType()) for c in [*columns, broken]])
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", broken).option("quote", '"').option("escape", '"')
            .option("nullValue", "").option("emptyValue", _EMPTY).option("maxCharsPerColumn", -1)
            .option("enforceSchema", True).csv(path))
    # A short record keeps the fields that it has; they may stand in the wrong columns.
    readable = F.col(f"`{broken}`").isNull()
    return rows.select(*[F.when(readable, F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`"))).alias(c)
                         for c in columns], f"`{broken}`")


def split_broken(records: DataFrame, broken: str = BROKEN) -> tuple[DataFrame, DataFrame]:
    """The readable records without the column ``broken``, and the texts of the others.

    ``records`` must be written or cached, as Spark can't read the broken texts of raw CSV alone.
    """
    return records.where(f"`{broken}` IS NULL").drop(broken), records.where(f"`{broken}` IS NOT NULL").select(broken)


def import_csv(spark: SparkSession, path: str, columns: Sequence[str], name: str) -> DataFrame:
    """Write the readable records of an export and its broken ones as two tables, and return both together."""
    readable, broken = split_broken(checkpoint_stage(scan_csv(spark, path, columns), f"{name}_records"))
    return checkpoint_stage(readable, name).unionByName(checkpoint_stage(broken, f"{name}_broken"), allowMissingColumns=True)
