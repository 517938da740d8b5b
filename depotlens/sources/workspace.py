"""Working folders on the storage that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from depotlens.sources.files import Location

_SETTING = "spark.checkpoint.dir"
_intermediates: dict[str, DataFrame] = {}
_tracked_intermediates: ContextVar[list[DataFrame]] = ContextVar("on_the_way")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured, except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(f"set {_SETTING} to a folder that the whole cluster shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="depotlens-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/depotlens/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new temporary path."""
    return str(output) if output else new_temp_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage and survives executor loss. It also gives the optimizer the actual
    data size, whereas a checkpoint would propagate an estimate.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "intermediate")
    rows.write.parquet(folder)
    _intermediates[folder] = materialized_df = spark.read.schema(rows.schema).parquet(
        folder
    )
    _tracked_intermediates.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediates it materialized."""
    intermediate_dfs: list[DataFrame] = []
    token = _tracked_intermediates.set(intermediate_dfs)
    try:
        result_df = compute()
    finally:
        _tracked_intermediates.reset(token)
    materialized_df = materialize(result_df)
    delete_materialized(*intermediate_dfs)
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for folder, materialized_df in list(_intermediates.items()):
        if any(materialized_df is df for df in dfs):
            Location(_intermediates.pop(folder).sparkSession, folder).delete()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        delete_materialized(materialized_df)


def delete_intermediates(spark: SparkSession) -> None:
    """Delete all data materialized by this process. Call only after all results are consumed."""
    while _intermediates:
        Location(spark, _intermediates.popitem()[0]).delete()
