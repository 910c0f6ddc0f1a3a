"""Command-line interface with one subcommand per job. Exit code 1 means a data check failed."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripworks.cli.arguments import parse_arguments
from tripworks.session import build_session
from tripworks.sources import catalog, scratch
from tripworks.streaming.sinks import CheckpointError

__all__ = []

log = logging.getLogger(__name__)
