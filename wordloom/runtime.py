"""Session-level helpers: where jobs may write, and how wide they run.

Jobs that save models or cut lineage write below the shared folder the
cluster names in ``spark.checkpoint.dir``.  Every run takes a fresh
sub-folder, so nothing a job writes ever overwrites another run's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    A local-mode session without one gets a new temporary folder (all its
    executors share the machine); on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="wordloom-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all "
            "executors for models, checkpoints and staged tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the configured checkpoint folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/wordloom/{name}-{uuid.uuid4().hex[:12]}"


def target_partitions(spark: SparkSession) -> int:
    """Parallelism to aim for: the session's shuffle width or core count."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


INPUT_PARTITIONS = "spark.wordloom.inputPartitions"
"""Session setting: partitions to deal a job's input rows to; unset, they stay as read."""


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many partitions as ``INPUT_PARTITIONS`` names.

    A Parquet row group cannot be split, so a small table of large rows (whole
    files, long texts) may land in a single task.  Set the number for such inputs;
    without it no shuffle is added.
    """
    wanted = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(wanted), *keys) if wanted else df


ROWS_PER_TASK = 100_000
"""Rows of a long table that one task takes, where every row costs much work."""


def deal_out(df: DataFrame) -> DataFrame:
    """``df`` in partitions of about ``ROWS_PER_TASK`` rows, if it has more rows than that.

    One Parquet row group holds up to a million short rows or more, and all go to one task.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    return df.repartition(tasks) if tasks > 1 else df


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """The folders directly below ``root`` whose names start with ``prefix``, by name."""
    fs, p = _fs_path(spark, root)
    found = fs.listStatus(p) if fs.exists(p) else []
    return sorted(st.getPath().toString() for st in found if st.isDirectory() and st.getPath().getName().startswith(prefix))


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(URI, modification time in ms) of the zero-byte files below ``folder``.

    Spark's readers list these files but have no rows for them.  The names of all files
    come in one call and are compared in a join; only the empty ones are asked for their
    time.  Names that the readers skip, starting with ``_`` or ``.``, are left out.
    """
    jvm = spark.sparkContext._jvm
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    names = jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    if not names:
        return []
    listed = spark.createDataFrame([(name,) for name in names.split("\n")], "name string")
    key = F.regexp_replace("name", "^file:/+", "file:/")
    full = files.select(F.col("_metadata.file_path").alias("name")).select(key.alias("key"))
    found = []
    for row in listed.withColumn("key", key).join(full, "key", "left_anti").sort("name").toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.name))
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((status.getPath().toString(), status.getModificationTime()))
    return found


# Versioned folders -----------------------------------------------------
#
# A "replace" never deletes: each write goes to a new folder
# ``<root>/v<number>-<tag>``, a ``_COMMITTED`` marker is created once the
# write has finished, and readers take the committed folder with the highest
# number.  A crashed write leaves an unmarked folder that readers ignore.

COMMIT_MARKER = "_COMMITTED"
_VERSION = re.compile(r"v(\d+)-([0-9a-f]+)")


def _versions(spark: SparkSession, root: str, committed_only: bool) -> list[tuple[int, str]]:
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for st in fs.listStatus(p):
        m = _VERSION.fullmatch(st.getPath().getName())
        if not (st.isDirectory() and m):
            continue
        if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)):
            continue
        found.append((int(m.group(1)), st.getPath().toString()))
    return sorted(found)


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every committed version folder under ``root``."""
    return _versions(spark, root, committed_only=True)


def new_version_path(spark: SparkSession, root: str, number: int | None = None, tag: str = "") -> str:
    """Path for a new version; by default numbered after every existing one.

    ``tag`` (hexadecimal digits) tells readers what the version holds.
    """
    if number is None:
        existing = _versions(spark, root, committed_only=False)
        number = existing[-1][0] + 1 if existing else 1
    return f"{root.rstrip('/')}/v{number:012d}-{tag}{uuid.uuid4().hex[:12]}"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Create the commit marker of a finished version folder."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_path(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, COMMIT_MARKER), True).close()


def latest_committed(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Newest committed version path (optionally numbered below ``below``)."""
    versions = [v for v in committed_versions(spark, root) if below is None or v[0] < below]
    return versions[-1][1] if versions else None


def write_version(df: DataFrame, root: str, fmt: str = "parquet", number: int | None = None, tag: str = "", **options) -> str:
    """Write ``df`` as a new committed version of the table at ``root``."""
    spark = df.sparkSession
    path = new_version_path(spark, root, number, tag)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    mark_committed(spark, path)
    return path


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", **options) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    path = latest_committed(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).options(**options).load(path)


def save_model_version(model, root: str) -> str:
    """Save an MLlib model or pipeline as a new committed version of ``root``."""
    spark = SparkSession.getActiveSession()
    path = new_version_path(spark, root)
    model.write().save(path)
    mark_committed(spark, path)
    return path


def latest_model_version(root: str) -> str:
    """Folder of the newest committed model version under ``root``."""
    path = latest_committed(SparkSession.getActiveSession(), root)
    if path is None:
        raise FileNotFoundError(f"no saved model under {root}")
    return path
