"""List the input files of a scan. The list can be long, so it stays in the JVM, which already holds it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from tallyvault.sources.files import Location, get_java_class


def file_path() -> Column:
    """Return the URI of each row's source file."""
    return col("_metadata.file_path").alias("file_path")


def relative_file_path(base_dir: Location) -> Column:
    """Return `file_path` relative to `base_dir`, still URI-encoded."""
    return regexp_replace(
        "file_path", rf"\A[^/]*(?://[^/]*+)?+(?:/[^/]*){{{base_dir.depth}}}/", ""
    )


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `file_path` of every input file of `scan_df`, including files with no rows."""
    spark = scan_df.sparkSession
    paths = scan_df._jdf.inputFiles()
    # Py4J does not accept a String[] where an Object[] is expected.
    object_array = spark.sparkContext._gateway.new_array(
        get_java_class(spark, "java.lang.Object"), len(paths)
    )
    get_java_class(spark, "java.lang.System").arraycopy(
        paths, 0, object_array, 0, len(paths)
    )
    paths_dataset = spark._jsparkSession.createDataset(
        get_java_class(spark, "java.util.Arrays").asList(object_array),
        _string_encoder(spark),
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        regexp_replace("value", ":///", ":/").alias("file_path")
    )


def few_files(scan_df: DataFrame, limit: int) -> list[str] | None:
    """Return the input file paths of `scan_df` as a list, or None if there are more than `limit`."""
    paths = scan_df._jdf.inputFiles()
    return (
        [path.replace(":///", ":/") for path in paths] if len(paths) <= limit else None
    )


def is_from_files(files_df: DataFrame) -> Column:
    """Return a condition that a row's `file_path` is in `files_df`. Filtering a scan on it prunes all other files."""
    paths = getattr(files_df.select("file_path")._jdf, "as")(
        _string_encoder(files_df.sparkSession)
    ).collectAsList()
    return Column(col("file_path")._jc.isInCollection(paths))


def _string_encoder(spark: SparkSession):
    return get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
