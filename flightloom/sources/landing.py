"""Read delivered files from a landing folder laid out as ``<landing>/<feed table>/<file>.csv|json``.

Files are read with the staged tables' schema, one row per file, so that both sources share the same
load path into the warehouse. Senders upload with a different suffix and rename on completion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom.sources.files import Folder
from flightloom.sources.tables import stream_files

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _to_deliveries(files_df: DataFrame) -> DataFrame:
    # Spark pushes _metadata filters down to file listing, so excluded files are never opened.
    name_expr = (
        "url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B'))"
    )
    return files_df.selectExpr(
        f"{name_expr} AS file_name",
        "split_part(path, '/', -2) AS feed",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS arrived_ts",
        "make_valid_utf8(CAST(content AS STRING)) AS content",
    )


def read_landing(spark: SparkSession, landing: str, suffix: str) -> DataFrame:
    """Read the files currently in the landing folder."""
    folder = Folder(spark, landing)
    pattern = f"*/*.{suffix}"
    paths = [f"{folder.path}/{pattern}"] if folder.last(pattern) else []
    return _to_deliveries(
        spark.read.format("binaryFile").schema(_FILE_SCHEMA).load(paths)
    )


def stream_landing(spark: SparkSession, landing: str, suffix: str) -> DataFrame:
    """Stream files from the landing folder as they arrive."""
    return _to_deliveries(
        stream_files(spark, f"{landing}/*/*.{suffix}", _FILE_SCHEMA, "binaryFile")
    )
