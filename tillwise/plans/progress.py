"""Track the progress of the latest load in a status file next to its tables."""

from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillwise.sources import files
from tillwise.sources.verification import LoadError

_FILE_NAME = "load_status.txt"


class LoadStage(IntEnum):
    """Load stages, in order: overwriting tables, row counts verified, dimensions deduplicated."""

    LOADING = 1
    VERIFIED = 2
    KEYED = 3


class LoadProgress(NamedTuple):
    """The stage of a load and the fingerprint of its source files."""

    stage: LoadStage
    fingerprint: str


def write_progress(
    spark: SparkSession, location: str, stage: LoadStage, fingerprint: str
) -> None:
    """Write the load's stage and source fingerprint to the status file."""
    files.write_text(spark, f"{location}/{_FILE_NAME}", f"{stage.name} {fingerprint}")


def read_progress(spark: SparkSession, location: str) -> LoadProgress | None:
    """Return the latest load's progress, or None if there is no status file.

    A truncated or unrecognized stage name is treated as ``LOADING``.
    """
    text = files.read_text(spark, f"{location}/{_FILE_NAME}")
    if text is None:
        return None
    stage, _, fingerprint = text.partition(" ")
    return LoadProgress(
        LoadStage.__members__.get(stage, LoadStage.LOADING), fingerprint
    )


def raise_if_load_incomplete(spark: SparkSession, location: str) -> None:
    """Raise if a load into ``location`` has started but is not ready for analysis."""
    progress = read_progress(spark, location)
    if progress and progress.stage < LoadStage.KEYED:
        raise LoadError(f"the last load into {location} did not finish")
