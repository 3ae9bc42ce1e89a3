"""Replay stored rows as files to run file-based and streaming jobs on historical data."""

from pyspark.sql import DataFrame

from fechadia.storage.datasets import publish_lines
from fechadia.storage.workspace import new_workspace_path


def replay_as_files(lines: DataFrame) -> str:
    """Write the ``texto`` column as text files in a new landing directory and return its path."""
    path = new_workspace_path(lines.sparkSession, "landing")
    publish_lines(lines.select("texto"), path)
    return path
