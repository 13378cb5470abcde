"""Committed storage for tables that jobs replace or append to.

Plain Parquet has no transactions, so every write here goes to a hidden
staging folder (names starting with ``_`` are skipped by Spark readers) and
becomes visible through one directory rename, which is atomic on HDFS and
POSIX file systems. A crash therefore leaves either nothing or a complete
write. Object stores without atomic rename need a transactional table format
instead.

* ``VersionedTable``: each write is a new ``v=<n>`` folder; readers take the
  highest one, so a replacement becomes visible at once or not at all.
* ``BatchTable``: an append-only table such as the fact table or the review
  labels. A generation ``v=<n>`` holds committed ``batch=<id>`` folders;
  appends add a batch, a rebuild writes a whole new generation and publishes
  it with one rename.

Working folders live under the session's ``spark.checkpoint.dir``, which on a
cluster must name a shared file system.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.sources.schemas import REVIEW_LABELS


def shared_work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_work_root(spark)}/adlens-{purpose}-{uuid.uuid4().hex}"


class Fs:
    """The Hadoop file system behind a path (local, HDFS or any other scheme)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway

    def _resolve(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._resolve(path)
        fs.mkdirs(p)

    def publish(self, src: str, dst: str) -> bool:
        """Rename ``src`` to ``dst``; False, and nothing moved, if ``dst`` exists.

        A plain rename would move the folder into an existing one instead.
        """
        hadoop = self._jvm.org.apache.hadoop.fs
        keep = self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename").getEnumConstants()[0]
        options = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = keep
        source = hadoop.Path(src)
        try:
            hadoop.FileContext.getFileContext(source.toUri(), self._conf).rename(source, hadoop.Path(dst), options)
        except Py4JJavaError as error:
            if self.exists(dst) and self.exists(src):
                return False
            raise error
        return True

    def fingerprint(self, path: str) -> str:
        """Digest of the names, sizes and times of the files at ``path``: it changes when they are replaced."""
        fs, p = self._resolve(path)
        top, files, found = fs.getFileStatus(p), fs.listFiles(p, True), []
        while files.hasNext():
            status = files.next()
            name = status.getPath().toString().removeprefix(top.getPath().toString())
            found.append((name or status.getPath().getName(), status.getLen(), status.getModificationTime()))
        return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:32]

    def file_sizes(self, path: str) -> list[int]:
        """Bytes of every Parquet file under ``path``."""
        fs, p = self._resolve(path)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            status = files.next()
            if status.getPath().getName().endswith(".parquet"):
                found.append(status.getLen())
        return found

    def modified(self, path: str) -> float:
        """Time of the last change, in seconds since 1970."""
        fs, p = self._resolve(path)
        return fs.getFileStatus(p).getModificationTime() / 1000

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._resolve(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._resolve(path)
        source = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def remove(self, path: str) -> None:
        """Delete a folder; only for folders that the caller made itself."""
        fs, p = self._resolve(path)
        fs.delete(p, True)

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Write ``df`` to ``path`` and return the number of rows written, counted during the write."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).options(**options).mode(
        "errorifexists"
    ).save(path)
    return int(obs.get["rows"])


def _version_dirs(fs: Fs, path: str, prefix: str = "v=") -> list[int]:
    return sorted(int(d[len(prefix):]) for d in fs.list_dirs(path) if d.startswith(prefix) and d[len(prefix):].isdigit())


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The current rows of a table stored at ``path`` by either class below; None if there is none."""
    versions = _version_dirs(Fs(spark), path)
    if not versions:
        return None
    base = f"{path}/v={versions[-1]}"
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).option("basePath", base).option("recursiveFileLookup", "true").parquet(base).select(*names)


class VersionedTable:
    """A Parquet table replaced atomically: every write is a new version folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = Fs(spark)

    def current_version(self) -> int | None:
        versions = _version_dirs(self.fs, self.path)
        return versions[-1] if versions else None

    def replace(self, df: DataFrame) -> int:
        """Store ``df`` as the new current version; returns the rows stored."""
        staging = self._staging()
        rows = write_counted(df, staging)
        self._publish(staging)
        return rows

    def _staging(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _publish(self, staging: str) -> None:
        self.fs.mkdirs(self.path)
        version = (self.current_version() or 0) + 1
        while not self.fs.publish(staging, f"{self.path}/v={version}"):
            version += 1  # another writer took this one

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={version}")


class ModelStore(VersionedTable):
    """A trained pipeline kept for later runs and replaced atomically."""

    def replace(self, model: PipelineModel) -> None:
        staging = self._staging()
        model.save(staging)
        self._publish(staging)

    def read(self) -> PipelineModel | None:
        """The current model; None if there is none yet."""
        version = self.current_version()
        return None if version is None else PipelineModel.load(f"{self.path}/v={version}")


class BatchTable:
    """An append-only table: committed batches inside an atomically swapped generation."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fs = Fs(spark)

    # generations
    def generation(self) -> int | None:
        gens = _version_dirs(self.fs, self.path)
        return gens[-1] if gens else None

    def _gen_dir(self, gen: int) -> str:
        return f"{self.path}/v={gen}"

    def batches(self) -> list[str]:
        gen = self.generation()
        if gen is None:
            return []
        return sorted(d[len("batch="):] for d in self.fs.list_dirs(self._gen_dir(gen)) if d.startswith("batch="))

    def has_batch(self, batch_id: str) -> bool:
        return batch_id in self.batches()

    def read(self, batch_ids: list[str] | None = None) -> DataFrame:
        """The current rows; optionally only those of some batches."""
        gen = self.generation()
        names = [f.name for f in self.schema.fields]
        if gen is None:
            return self.spark.createDataFrame([], self.schema)
        base = self._gen_dir(gen)
        if batch_ids is not None:
            present = set(self.batches())
            paths = [f"{base}/batch={b}" for b in batch_ids if b in present]
            if not paths:
                return self.spark.createDataFrame([], self.schema)
            return self.spark.read.schema(self.schema).parquet(*paths).select(*names)
        return self.spark.read.schema(self.schema).option("basePath", base).parquet(base).select(*names)

    def create(self, initial: DataFrame | None = None) -> "BatchTable":
        """Start the store with its first generation, holding ``initial`` labels if given."""
        if self.generation() is not None:
            raise FileExistsError(f"table {self.path} already exists")
        self._publish_generation(initial, batch_id="initial")
        return self

    def append(
        self, labels: DataFrame, batch_id: str | None = None, check: Callable[[DataFrame], object] | None = None
    ) -> tuple[str, int]:
        """Commit ``labels`` (rows of the table) as one new batch of the current generation.

        Returns the batch id and the rows committed. A batch id that is already
        committed is not written again, which makes replays idempotent. ``check``
        gets the written rows before readers see them; if it fails, they never do.
        """
        gen = self.generation()
        batch_id = batch_id or uuid.uuid4().hex
        if self.has_batch(batch_id):
            return batch_id, 0
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        rows = write_counted(self._conform(labels), staging)
        if check is not None:
            check(self.spark.read.schema(self.schema).parquet(staging))
        if gen is None:
            if self.generation() is None:
                self.create()
            gen = self.generation()
        if not self.fs.publish(staging, f"{self._gen_dir(gen)}/batch={batch_id}"):
            return batch_id, 0  # the same batch was committed meanwhile
        return batch_id, rows

    def begin_generation(self) -> "GenerationBuilder":
        """A new generation built apart from the current one, published by ``commit``."""
        return GenerationBuilder(self)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _publish_generation(self, initial: DataFrame | None, batch_id: str) -> int:
        builder = self.begin_generation()
        if initial is not None:
            builder.append(initial, batch_id)
        return builder.commit()


class LabelStore(BatchTable):
    """The review label table (review_id, sentiment, topic)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REVIEW_LABELS)


class GenerationBuilder:
    """Batches of a generation staged apart until ``commit`` publishes them."""

    def __init__(self, store: BatchTable):
        self.store = store
        self.staging = f"{store.path}/_staging/gen-{uuid.uuid4().hex}"
        store.fs.mkdirs(self.staging)

    def append(self, labels: DataFrame, batch_id: str | None = None) -> int:
        batch_id = batch_id or uuid.uuid4().hex
        return write_counted(self.store._conform(labels), f"{self.staging}/batch={batch_id}")

    def read(self) -> DataFrame:
        return (
            self.store.spark.read.schema(self.store.schema)
            .option("basePath", self.staging)
            .parquet(self.staging)
            .select(*[f.name for f in self.store.schema.fields])
        )

    def commit(self) -> int:
        """Publish the generation; readers switch to it in one rename."""
        gen = (self.store.generation() or 0) + 1
        self.store.fs.mkdirs(self.store.path)
        while not self.store.fs.publish(self.staging, self.store._gen_dir(gen)):
            gen += 1  # another writer took this one
        return gen
