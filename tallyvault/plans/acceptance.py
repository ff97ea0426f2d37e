"""Publishing the overall pass/fail result of an acceptance check."""

import json
import logging

from pyspark.sql import Column, DataFrame

from tallyvault.errors import DataQualityError
from tallyvault.sources.files import Location
from tallyvault.sources.tables import publishing

log = logging.getLogger(__name__)


def publish_check_result(
    target: Location, results_df: DataFrame, pass_condition: Column, enforce: bool
) -> DataFrame:
    """Store a check's findings, and in `_verdict.json` among them whether every row `passes`.

    With `enforce` a failed check raises a `DataQualityError`, after the findings have been stored.
    """
    reader = target.spark.read.schema(results_df.schema)
    with publishing(target) as path:
        results_df.write.parquet(path)
        failure_count = reader.parquet(path).filter(~pass_condition).count()
        summary = json.dumps(
            {"passed": failure_count == 0, "failing_rows": failure_count}
        )
        (Location(target.spark, path) / "_verdict.json").create_text(summary)
    message = (
        f"{target.name}: FAIL on {failure_count} rows"
        if failure_count
        else f"{target.name}: PASS"
    )
    if failure_count and enforce:
        raise DataQualityError(message)
    log.log(logging.WARNING if failure_count else logging.INFO, message)
    return reader.parquet(str(target))
