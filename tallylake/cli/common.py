"""Shared CLI helpers for getting a Spark session, running a job and mapping failures to exit codes."""

import argparse
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PySparkRuntimeError
from pyspark.sql import SparkSession

from tallylake.errors import LakeError

logger = logging.getLogger(__name__)


def add_layers(parser: argparse.ArgumentParser, *layers: str) -> None:
    """Add a required ``--<layer>_bucket`` argument for each layer."""
    for layer in layers:
        help_text = f"folder or URI of the {layer} layer, or a pattern such as /lake/{{domain}}/{layer}"
        parser.add_argument(f"--{layer}_bucket", required=True, help=help_text)


def execute(
    parser: argparse.ArgumentParser,
    job: Callable[[SparkSession, argparse.Namespace], None],
    argv: Sequence[str] | None,
) -> int:
    """Parse arguments and run the job. Return 0 on success or 1 on failure; invalid arguments exit with code 2.

    An active Spark session is reused unchanged, so commands can also be called programmatically.
    """
    args = parser.parse_args(argv)
    if argv is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        job(_session(parser.prog), args)
    except LakeError as error:
        logger.error("%s", error)
        return 1
    except (PySparkException, Py4JJavaError):
        logger.exception("%s failed", parser.prog)
        return 1
    return 0


def _session(app_name: str) -> SparkSession:
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return (
            SparkSession.builder.appName(app_name)
            .config("spark.ui.enabled", False)
            .getOrCreate()
        )
