"""Helpers for inspecting the Parquet file scans in a DataFrame's physical plan."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Scan(NamedTuple):
    columns: list[str]
    folders: int
    files: int
    pushed_filters: str


def get_file_scans(df: DataFrame) -> list[Scan]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        Scan(
            list(leaf.schema().fieldNames()),
            leaf.selectedPartitions().partitionCount(),
            leaf.selectedPartitions().totalNumberOfFiles(),
            leaf.metadata().apply("PushedFilters"),
        )
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
