"""CSV exports with a header row that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``, as in a database ``COPY``. No
string is reserved as a null marker, so real values cannot be mistaken for nulls.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from havenmart.sources.files import SUCCESS_MARKER, replace_folder
from havenmart.sources.locations import PathLike, resolve_location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
_RECORDS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: PathLike) -> None:
    """Write ``df`` to a CSV directory, replacing any existing export only once complete."""
    target_dir = resolve_location(df.sparkSession, path)
    staging_dir = target_dir.new_draft()
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        staging_dir.uri
    )
    replace_folder(df.sparkSession, target_dir, staging_dir)


def read_csv_export(
    spark: SparkSession, path: PathLike, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, failing if it is incomplete or does not match ``schema``."""
    export_dir = resolve_location(spark, path)
    if not (export_dir / SUCCESS_MARKER).exists():
        raise FileNotFoundError(f"there is no complete export at {export_dir}")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Spark reads any field equal to nullValue as null, so use a sentinel absent from the data.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(export_dir.glob)
