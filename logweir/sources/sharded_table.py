"""A merge-on-read Parquet table that a streaming job updates incrementally.

Overwriting Parquet in place loses data if the job fails mid-write, and its cost grows with the
table size. Instead, each micro-batch writes only its changes as a new *layer*, then publishes a
small commit file that lists the layers and records the last applied micro-batch::

    rows/<unique name>/shard=<n>/part-*.parquet
    commits/<number>.json

Readers merge the layers. When a tier reaches ``LAYERS_PER_FOLD`` layers, they are compacted into
one layer of the next tier, so the layer count and write amplification both grow logarithmically
with the number of batches.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir import storage

LAYERS_PER_FOLD = 8

# Retain superseded files for this many commits so that in-flight reads can finish.
RETAINED_COMMITS = 20


@dataclass(frozen=True)
class Layer:
    """A directory of shards. ``tier`` is its compaction level; None excludes it from compaction."""

    folder: str
    shards: list[int]
    tier: int | None

    def places(self, shards: Collection[int] | None = None) -> list[str]:
        return [
            f"{self.folder}/shard={n}"
            for n in self.shards
            if shards is None or n in shards
        ]


@dataclass(frozen=True)
class Commit:
    """Table state after micro-batch ``batch_id``. ``note`` is writer-defined integer metadata."""

    number: int = 0
    batch_id: int | None = None
    note: int | None = None
    schema: dict | None = None
    totals: dict[str, str] = field(default_factory=dict)
    layers: list[Layer] = field(default_factory=list)


class ShardedTable:
    """Writer for a sharded table. ``shard_expr`` is an integer expression over its columns.

    ``totals`` maps columns to the aggregate (``sum``, ``min`` or ``max``) used to merge rows; all
    other columns form the merge key. Rows whose sums are all 0 are dropped, so a row is deleted by
    adding it with negated values. Without ``totals``, rows are appended without merging.

    Only one writer may be active at a time. It deletes the superseded files that it wrote itself,
    but never those from an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        shard_expr: Column | None = None,
        totals: Mapping[str, str] | None = None,
    ) -> None:
        self._shard = shard_expr
        self._totals = dict(totals or {})
        self._spark = spark
        self._root = storage.Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._last_needed: dict[str, int] = {}
        self.commit = _read_latest_commit(self._root)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed. Only the latest may be replayed."""
        last_batch_id = self.commit.batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(f"{self._root.uri} is ahead of its job's checkpoint")
        return batch_id == last_batch_id

    def shards(self) -> set[int]:
        """Return the IDs of the shards that contain rows."""
        return {shard for layer in self.commit.layers for shard in layer.shards}

    def read(
        self, shards: Collection[int] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows of ``shards`` (default: all), semi-joined to ``like`` if given."""
        return self._read(self.commit.layers, shards, like)

    def replace(self, batch_id: int, rows: DataFrame, note: int | None = None) -> None:
        """Overwrite the table with ``rows``, as a base layer that is never compacted."""
        self._publish(batch_id, note, [self._write(rows, tier=None)])

    def add(self, batch_id: int, changes: DataFrame, note: int | None = None) -> None:
        """Commit a micro-batch's changes (one row per key), unless it was already applied."""
        if self.has_applied(batch_id):
            return
        layers = _filter_non_empty_layers(
            [*self.commit.layers, self._write(changes, tier=0)]
        )
        while _is_full_tier(candidates := layers[-LAYERS_PER_FOLD:]):
            layers[-LAYERS_PER_FOLD:] = [
                self._write(self._read(candidates), candidates[0].tier + 1)
            ]
        self._publish(batch_id, note, layers)

    def drop(self, shards: Collection[int]) -> None:
        """Drop the given shards from the table."""
        layers = [
            replace(
                layer, shards=[shard for shard in layer.shards if shard not in shards]
            )
            for layer in self.commit.layers
        ]
        self._publish(self.commit.batch_id, self.commit.note, layers)

    def free_superseded(self, retained_commits: int) -> None:
        """Delete this writer's files last referenced more than ``retained_commits`` commits ago."""
        active_paths = {
            path
            for layer in self.commit.layers
            for path in (layer.folder, *layer.places())
        }
        for path, last_referenced in list(self._last_needed.items()):
            if path in active_paths:
                self._last_needed[path] = self.commit.number
            elif self.commit.number - last_referenced > retained_commits:
                (self._root / path).remove()
                del self._last_needed[path]

    def _read(
        self,
        layers: list[Layer],
        shards: Collection[int] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        state = Commit(
            schema=self._schema.jsonValue(), totals=self._totals, layers=layers
        )
        return _read(self._spark, self._root.uri, state, shards, like)

    def _write(self, rows: DataFrame, tier: int | None) -> Layer:
        layer_dir = f"rows/{uuid.uuid4().hex}"
        target = self._root / layer_dir
        sharded_df = rows.select(*self._schema.fieldNames(), F.lit(0).alias("shard"))
        if self._shard is not None:
            sharded_df = sharded_df.withColumn("shard", self._shard).hint(
                "rebalance", "shard"
            )
        sharded_df.write.partitionBy("shard").parquet(target.uri)
        shard_dirs = [name for name in target.names() if name.startswith("shard=")]
        layer = Layer(
            layer_dir, [int(name.removeprefix("shard=")) for name in shard_dirs], tier
        )
        self._last_needed |= dict.fromkeys(
            [layer_dir, *layer.places()], self.commit.number + 1
        )
        return layer

    def _publish(
        self, batch_id: int | None, note: int | None, layers: list[Layer]
    ) -> None:
        version = self.commit.number + 1
        schema = self._schema.jsonValue()
        commit = Commit(
            version,
            batch_id,
            note,
            schema,
            self._totals,
            _filter_non_empty_layers(layers),
        )
        commit_path = f"commits/{version:012d}.json"
        staging = self._root / f"commits/_pending-{uuid.uuid4().hex}"
        staging.write_text(json.dumps(asdict(commit)))
        staging.move_to(self._root / commit_path)
        self.commit = commit
        self._last_needed[commit_path] = version
        self.free_superseded(RETAINED_COMMITS)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read a sharded table as of its latest commit. Safe to call while the writer is running."""
    commit = _read_latest_commit(storage.Location(spark, path))
    if commit.schema is None:
        raise FileNotFoundError(f"nothing has been committed to {path}")
    return _read(spark, path, commit)


def _read_latest_commit(root: storage.Location) -> Commit:
    commits_dir = root / "commits"
    commit_files = [name for name in commits_dir.names() if name.endswith(".json")]
    if not commit_files:
        return Commit()
    metadata = json.loads((commits_dir / commit_files[-1]).read_text())
    return Commit(
        **metadata | {"layers": [Layer(**layer) for layer in metadata["layers"]]}
    )


def _filter_non_empty_layers(layers: list[Layer]) -> list[Layer]:
    return [layer for layer in layers if layer.shards]


def _is_full_tier(layers: list[Layer]) -> bool:
    return len(layers) == LAYERS_PER_FOLD and len({layer.tier for layer in layers}) == 1


def _read(
    spark: SparkSession,
    root: str,
    commit: Commit,
    shards: Collection[int] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    paths = [
        storage.join(root, path)
        for layer in commit.layers
        for path in layer.places(shards)
    ]
    df = spark.read.schema(StructType.fromJson(commit.schema)).parquet(*paths)
    columns = df.columns
    if like is not None:
        df = df.join(like, like.columns, "left_semi")
    if commit.totals and len(commit.layers) > 1:
        aggs = [
            F.call_function(func, name).alias(name)
            for name, func in commit.totals.items()
        ]
        sums = F.array(*[name for name, func in commit.totals.items() if func == "sum"])
        merge_keys = [name for name in columns if name not in commit.totals]
        df = (
            df.groupBy(*merge_keys)
            .agg(*aggs)
            .filter(F.size(F.array_remove(sums, 0)) > 0)
        )
    return df.select(*columns)
