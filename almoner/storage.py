"""Shared storage utilities built on the same Hadoop FileSystem API that Spark uses."""

import logging
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(path: str) -> str:
    """Make a path absolute unless it has a scheme, so it resolves the same on every executor."""
    return path if urlparse(path).scheme else os.path.abspath(path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, *paths: str) -> bool:
    return len({qualify_path(spark, path) for path in paths}) == 1


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the sorted integer values of the ``column=value`` entries directly under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session, whose executors share one disk, may go without that setting. It gets
    a temporary folder, which is removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_temp_dir().name


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="almoner-", ignore_cleanup_errors=True)


def resolve_output_dir(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, otherwise a unique path for the job in the shared directory."""
    output_dir = output or _make_unique_path(spark, job)
    logging.getLogger(__name__).info("%s writes to %s", job, output_dir)
    return output_dir


def _make_unique_path(spark: SparkSession, label: str) -> str:
    return f"{get_shared_dir(spark)}/almoner/{label}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{folder}/{name}.parquet"


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table in overwrite mode and read it back with the same schema."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, str]:
    path = _make_unique_path(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table for reuse. The table is deleted when Spark exits.

    Unlike caching, this survives executor loss. Unlike checkpointing, it allows column pruning
    downstream and gives the optimizer accurate size statistics.
    """
    materialized, path = _write_scratch(rows)
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def scratch_space() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped ``materialize`` whose tables are deleted on exit, unless the block raises."""
    scratch_paths = []

    def materialize_scoped(rows: DataFrame) -> DataFrame:
        materialized, path = _write_scratch(rows)
        scratch_paths.append(_resolve_hadoop_path(rows.sparkSession, path))
        return materialized

    yield materialize_scoped
    for file_system, hadoop_path in scratch_paths:
        file_system.delete(hadoop_path, True)


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a scratch table for the duration of the block."""
    with scratch_space() as materialize_scoped:
        yield materialize_scoped(rows)
