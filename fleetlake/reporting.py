"""Run reports: summary metrics that are logged and stored alongside a job's output."""

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from fleetlake.sources import files

logger = logging.getLogger(__name__)


def write_run_report(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping[str, object]
) -> None:
    """Log `metrics` and write them to `<output_dir>/reports/<name>-<timestamp>.json`."""
    payload = json.dumps(dict(metrics), default=str)
    logger.info("%s: %s", name, payload)
    files.write_text_atomically(
        spark,
        f"{output_dir}/reports/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json",
        payload,
    )
