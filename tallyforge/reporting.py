"""Report data quality issues without collecting unbounded results to the driver."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, substring, to_json

from tallyforge.workspace import create_scratch_folder, write_table

LOG = logging.getLogger("tallyforge")

REPORT_DIR_CONF_KEY = "spark.tallyforge.reportDir"
MAX_EXAMPLE_ROWS = 25
MAX_EXAMPLE_CHARS = 200


class DataError(ValueError):
    """Raised when the data violates a constraint that the job requires."""


def report(
    violations: DataFrame, name: str, message: str, level: int = logging.WARNING
) -> DataFrame:
    """Quarantine `violations` in a new run partition of table `name` in the report directory.

    If no directory is configured, uses scratch space that lasts only until the application exits.
    """
    spark = violations.sparkSession
    report_dir = spark.conf.get(REPORT_DIR_CONF_KEY, None) or create_scratch_folder(
        spark, "reports"
    )
    return quarantine(
        violations, f"{report_dir}/{name}/run={uuid.uuid4()}", message, level
    )


def quarantine(
    violations: DataFrame, path: str, message: str, level: int = logging.WARNING
) -> DataFrame:
    """Write all `violations` to a new table and return it, logging example rows if there are any."""
    quarantined_df = write_table(violations.hint("rebalance"), path)
    if LOG.isEnabledFor(level) and (description := _format_examples(quarantined_df)):
        LOG.log(level, "%s %s\nAll are kept in %s", message, description, path)
    return quarantined_df


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `DataError` with example rows if `violations` is not empty."""
    description = _format_examples(violations)
    if description:
        raise DataError(f"{message} {description}")


def _format_examples(df: DataFrame) -> str | None:
    truncated_json = substring(to_json(struct("*")), 1, MAX_EXAMPLE_CHARS)
    examples = [
        row[0] for row in df.limit(MAX_EXAMPLE_ROWS).select(truncated_json).collect()
    ]
    if not examples:
        return None
    count = len(examples) if len(examples) < MAX_EXAMPLE_ROWS else df.count()
    return "\n  ".join([f"({count} in all):", *examples])
