"""Headed CSV files: catalogue imports with declared schemas and single-file report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Options shared by reader and writer so a written file reads back unchanged: quotes are doubled
# inside quoted fields, surrounding spaces are kept, a null is an empty unquoted field and an
# empty string is a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


# A quoted empty field is read as this private-use marker and turned back into '', because Spark
# would otherwise read it as null like an unquoted empty field.
EMPTY_MARKER = "\uE000\uE001"


def read_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema (no type inference).

    ``multi_line`` allows quoted line breaks inside fields; turn it off for large files without
    them so Spark can split each file across tasks.
    """
    df = (spark.read.options(**CSV_OPTIONS)
          .option("multiLine", str(multi_line).lower())
          .option("mode", "FAILFAST")
          .option("emptyValue", EMPTY_MARKER)
          .schema(schema)
          .csv(path))
    fields = StructType.fromDDL(schema).fields
    return df.select(*[F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in fields])


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing earlier output there.

    ``single_file`` gathers the rows into one part file; use it only for report-sized results.
    """
    out = df.repartition(1) if single_file else df  # a shuffle, so that the work before it stays parallel
    (out.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", "false").option("emptyValue", '""')
     .csv(path))
