"""Checks that stop a job before it publishes bad data or overwrites its own input."""

from collections.abc import Sequence
from itertools import permutations, product

from pyspark.sql import DataFrame, SparkSession

from fechadia.errors import DataCheckError
from fechadia.storage.filesystem import Location

_MAX_ERROR_EXAMPLES = 5


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def require_same_rows(left_df: DataFrame, right_df: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` if the DataFrames differ. Assumes neither has duplicate rows."""
    unmatched_df = (
        left_df.union(right_df).groupBy(left_df.columns).count().filter("count <> 2")
    )
    require_empty(unmatched_df.drop("count"), message)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` is missing, so it is not mistaken for an empty dataset."""
    if not Location(spark, path).exists():
        raise ValueError(f"{path} does not exist")


def require_disjoint_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise ``ValueError`` if an output path contains, or is inside, an input or another output.

    An input may be a glob pattern, which covers every path it matches now or could match later.
    """
    hadoop_fs = spark._jvm.org.apache.hadoop.fs

    def resolve_path(path: str) -> str:
        return Location(spark, path).absolute().rstrip("/")

    def matches_glob(segment: str, glob: str) -> bool:
        return segment == glob or hadoop_fs.GlobPattern(glob).matches(segment)

    output_paths = list(map(resolve_path, outputs))
    for output, other in permutations(output_paths, 2):
        if f"{other}/".startswith(f"{output}/"):
            raise ValueError(f"writing {output} would replace {other}")
    input_patterns = [
        resolve_path(glob)
        for path in inputs
        for glob in hadoop_fs.GlobExpander.expand(path)
    ]
    for output, pattern in product(output_paths, input_patterns):
        output_segments = output.split("/")
        pattern_segments = pattern.split("/")
        if all(map(matches_glob, output_segments, pattern_segments)):
            effect = (
                "replace"
                if len(output_segments) <= len(pattern_segments)
                else "change the input"
            )
            raise ValueError(f"writing {output} would {effect} {pattern}")
