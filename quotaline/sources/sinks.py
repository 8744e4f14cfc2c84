"""Writing reports, cleansed tables and the exception log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                 order_by: list | None = None) -> str:
    """Write one named report under ``root``, overwritten, with a header for CSV.

    ``order_by`` sorts the output (a range shuffle) when readers need the
    report's row order; reports are otherwise written unsorted.
    """
    path = f"{root.rstrip('/')}/{name}"
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_exceptions(df: DataFrame, root: str, run_id: str) -> str:
    """Write the exception log under ``run_id``, replacing only that run.

    The log has one folder per run, so a rerun of the same cycle replaces its
    own rows, also by none, and leaves other runs alone.
    """
    path = f"{root.rstrip('/')}/exception_log"
    df.write.mode("overwrite").parquet(f"{path}/run_id={run_id}")
    return path


def write_reports(reports: dict, root: str, staging: str, fmt: str = "parquet",
                  parallelism: int = 4) -> dict[str, str]:
    """Write independent reports concurrently; returns name -> path.

    All reports are computed into the ``staging`` folder first. The published ones
    are replaced from there only when every one has succeeded, so a failure
    leaves the earlier reports as they were.

    Values are a DataFrame or a ``(DataFrame, order_by)`` pair. Each write is
    its own Spark job; submitting them from a few threads lets the scheduler
    overlap small jobs instead of leaving cores idle between them.
    """
    parts = {name: value if isinstance(value, tuple) else (value, None)
             for name, value in reports.items()}

    def stage(name: str) -> DataFrame:
        df = parts[name][0]
        return df.sparkSession.read.schema(df.schema).parquet(write_table(df, f"{staging}/{name}"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        staged = dict(zip(parts, pool.map(stage, parts)))
        paths = pool.map(lambda name: write_report(staged[name], root, name, fmt, order_by=parts[name][1]), parts)
        return dict(zip(parts, paths))
