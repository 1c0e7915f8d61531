"""Versioned Parquet tables with all-or-nothing replacement.

Plain Parquet has no transactions, and overwriting a path that a plan still
reads deletes its data first.  A ``Warehouse`` therefore never overwrites:
each write goes to a new numbered version directory, and readers pick the
newest version whose ``_SUCCESS`` marker Spark wrote when the job committed.
A failed or half-finished write leaves no marker, so readers keep seeing the
previous complete table.  An append is its own version whose directory name ends
in ``.append``; reading unions it with the versions below it, so existing
rows are never rewritten.  An upsert (``.upsert``) also holds only its own rows;
reading hides older rows of the keys it holds.

Tables that were never written fall back to a seed directory of Parquet
files (``<seed_dir>/<name>.parquet``), read with an explicit schema.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.  Working folders live under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas

_VERSION_PREFIX = "version-"
_PARTIAL = (".append", ".upsert")
MAX_CHANGES = 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/dailyseries/{label}-{uuid.uuid4().hex[:12]}"


class _Fs:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        path = self._path(p)
        return bool(path.getFileSystem(self._conf).exists(path))

    def list_dirs(self, p: str) -> list[str]:
        path = self._path(p)
        fs = path.getFileSystem(self._conf)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


class Warehouse:
    """A set of named, versioned tables under ``root``.

    ``seed_dir`` holds the starting contents of tables not yet written here.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None,
                 table_schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None
        self.schemas = dict(schemas.TABLES)
        self.schemas.update(table_schemas or {})
        self._fs = _Fs(spark)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str]]:
        out = []
        for d in self._fs.list_dirs(self._table_dir(name)):
            if d.startswith(_VERSION_PREFIX):
                out.append((int(d[len(_VERSION_PREFIX):].split(".")[0]), d))
        return sorted(out)

    def _committed(self, name: str) -> list[tuple[int, str]]:
        return [(v, d) for v, d in self._versions(name)
                if self._fs.exists(f"{self._table_dir(name)}/{d}/_SUCCESS")]

    def version(self, name: str) -> int:
        """Number of the newest committed version, 0 when only the seed exists."""
        committed = self._committed(name)
        return committed[-1][0] if committed else 0

    def _schema(self, name: str, df: DataFrame | None = None) -> T.StructType:
        if name in self.schemas:
            return self.schemas[name]
        if df is not None:
            return df.schema
        raise KeyError(f"no schema known for table {name!r}")

    def _seed(self, name: str) -> DataFrame:
        schema = self._schema(name)
        if self.seed_dir and self._fs.exists(f"{self.seed_dir}/{name}.parquet"):
            return self.spark.read.schema(schema).parquet(f"{self.seed_dir}/{name}.parquet")
        return self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        """The newest complete contents of ``name``."""
        layers = []
        for _, d in reversed(self._committed(name)):
            layers.insert(0, (self.spark.read.schema(self._schema(name)).parquet(
                f"{self._table_dir(name)}/{d}"), d.endswith(".upsert")))
            if not d.endswith(_PARTIAL):
                break
        else:
            layers.insert(0, (self._seed(name), False))
        if any(upsert for _, upsert in layers):
            return self._newest_by_key(layers, schemas.KEYS[name])
        out = layers[0][0]
        for rows, _ in layers[1:]:
            out = out.unionByName(rows)
        return out

    @staticmethod
    def _newest_by_key(layers: list[tuple[DataFrame, bool]], keys: list[str]) -> DataFrame:
        """All layers, without the rows whose key a later upsert holds.

        Only the keys of the upserts are grouped and joined, so the large first layer is broadcast-joined, not
        shuffled, while changes are few.  A row with a NULL in its key is never hidden.
        """
        numbered = [(rows.withColumn("_layer", F.lit(i)), upsert) for i, (rows, upsert) in enumerate(layers)]
        every = reduce(DataFrame.unionByName, [rows for rows, _ in numbered])
        newest = reduce(DataFrame.unionByName, [rows.select(*keys, "_layer") for rows, upsert in numbered if upsert]
                        ).groupBy(*keys).agg(F.max("_layer").alias("_newest"))
        return (every.join(newest, keys, "left").where("_newest IS NULL OR _layer >= _newest")
                .select(*layers[0][0].columns))

    def _next_dir(self, name: str, suffix: str = "") -> str:
        existing = self._versions(name)
        v = (existing[-1][0] if existing else 0) + 1
        return f"{self._table_dir(name)}/{_VERSION_PREFIX}{v:06d}{suffix}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new contents of ``name``; readers switch only on success."""
        schema = self._schema(name, df)
        self.schemas.setdefault(name, schema)
        df.select([f.name for f in schema.fields]).write.mode("errorifexists").parquet(
            self._next_dir(name))
        return self.read(name)

    def create(self, name: str) -> None:
        """Write ``name`` as an empty table with its declared columns unless a version of it exists."""
        if not self.version(name):
            self.replace(name, self.spark.createDataFrame([], self._schema(name)))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to ``name`` without rewriting the rows already stored."""
        schema = self._schema(name, df)
        self.schemas.setdefault(name, schema)
        df.select([f.name for f in schema.fields]).write.mode("errorifexists").parquet(
            self._next_dir(name, ".append"))
        return self.read(name)

    def upsert(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all stored rows of each key that ``df`` holds by those of ``df``, writing ``df`` alone.

        The key is the table's in ``schemas.KEYS``.  Readers see the table before or after, never a mix.  After
        ``MAX_CHANGES`` partial writes in a row the table is written out whole, so that reads stay cheap.
        """
        schema = self._schema(name, df)
        df.select([f.name for f in schema.fields]).write.mode("errorifexists").parquet(self._next_dir(name, ".upsert"))
        newest = [d for _, d in self._committed(name)][-MAX_CHANGES:]
        if len(newest) == MAX_CHANGES and all(d.endswith(_PARTIAL) for d in newest):
            return self.replace(name, self.read(name))
        return self.read(name)

    def newest_part(self, name: str) -> DataFrame:
        """Only the rows that the last committed write of ``name`` added."""
        return self.spark.read.schema(self._schema(name)).parquet(f"{self._table_dir(name)}/{self._committed(name)[-1][1]}")

    def publish_view(self, name: str) -> DataFrame:
        """Expose the newest version of ``name`` as a temporary view of that name."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df
