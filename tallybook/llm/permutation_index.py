"""Approximate nearest neighbour search with a permutation index.

Nearby vectors rank a fixed set of *pivots* in a similar order by distance. Each vector is therefore
added, with the pivot's rank, to the inverted files of its nearest pivots. A query reads the files
of its own nearest pivots (its *head*) and sums the rank differences, giving Spearman's footrule
distance. Exact distances are computed only for a shortlist of the vectors with the smallest sums.

The index is partitioned into shards of bounded size by each vector's nearest (*home*) pivot, and
each shard has its own inverted files (see `pivot_files`). A skewed pivot spans many shards. The
number of pivots to probe and the shortlist size are tuned against exact search at build time.
"""

import json
import math
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    col,
    expr,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.files import Folder
from tallybook.llm.arrays import lengths_to_offsets, ranges
from tallybook.llm.frames import (
    ScratchDir,
    one_file_per_core,
    deduplicate_by_key,
    checkpoint_to_storage,
    write_table,
)
from tallybook.llm.pivot_files import (
    MAX_DEPTH,
    SHARD_SCHEMA,
    to_matrix,
    find_nearest_pivots,
    build_inverted_files,
    search_shard,
)
from tallybook.operators.joins import join_lookup

VECTORS_PER_SHARD = 4096
QUERIES_PER_BLOCK = 8192
TUNING_QUERIES = 200
MIN_PIVOTS, MAX_PIVOTS = 512, 8192

_SETTINGS = "settings.json"
_ROUTE = "head ARRAY<SMALLINT>, shards ARRAY<INT>"
_FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE, place INT, home INT"


@dataclass(frozen=True)
class IndexSettings:
    """Layout and search parameters for the vectors of one dimension.

    Attributes:
        depth: the number of nearest pivots each vector is indexed under.
        shard_size: the average number of vectors per shard.
        home_sizes: for each pivot, the number of vectors that have it as their nearest pivot.
        probes: the number of nearest pivots whose shards are searched for each query.
        shortlist: the number of candidates reranked in each probed shard.
        recall: the recall measured on the tuning queries with these settings.
    """

    depth: int
    shard_size: int
    home_sizes: list[int]
    probes: int
    shortlist: int
    recall: float = 1.0

    def shard_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards spanned by each pivot's vectors."""
        offsets = lengths_to_offsets(self.home_sizes)
        first = offsets[:-1] // self.shard_size
        return first, np.where(
            np.diff(offsets), (offsets[1:] - 1) // self.shard_size - first + 1, 0
        )


class PermutationIndex:
    """A Euclidean distance index over ``vec_id`` and ``embedding``, stored in a shared folder.

    Distance is only defined between vectors of equal dimension, so each dimension is indexed and
    searched separately. Vectors that are null or zero, or contain a null or non-finite component,
    are dropped from both the index and the queries, as are rows without an id. Rows are
    deduplicated by id (see `deduplicate_by_key`), and other columns are ignored. An index built
    from an empty table returns no results.

    Attributes:
        settings: the index settings, keyed by vector dimension.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        saved = json.loads(self._folder.read_text(_SETTINGS))
        self.settings = {
            int(length): IndexSettings(**values) for length, values in saved.items()
        }

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        path: str,
        depth: int = 96,
        k: int = 10,
        recall: float = 0.98,
        shard_size: int = VECTORS_PER_SHARD,
    ) -> Self:
        """Index ``rows`` and tune the search to reach ``recall`` on the ``k`` nearest neighbours.

        Pivots are sampled from the distinct vectors. Their number is four times the square root of
        the row count, clamped between `MIN_PIVOTS` and `MAX_PIVOTS`. Tuning uses an exact search
        for `TUNING_QUERIES` rows as ground truth.
        """
        if not 1 <= depth <= MAX_DEPTH:
            raise ValueError(f"a vector is posted in 1 to {MAX_DEPTH} files")
        spark = rows.sparkSession
        vectors = _filter_valid_vectors(rows)
        settings = {}
        folder = Folder(spark, path)
        distinct_count = approx_count_distinct(xxhash64("vector"))
        for length, *counts in (
            vectors.groupBy("length").agg(F.count("*"), distinct_count).collect()
        ):
            space = _VectorSpace(spark, folder, length)
            subset = vectors.where(col("length") == length)
            layout = space.fill(subset, *counts, depth, shard_size)
            sample = _sample_distinct_values(
                subset, "vec_id", TUNING_QUERIES, sum(layout.home_sizes)
            )
            settings[length] = asdict(space.tuned(layout, sample, k, recall))
        folder.create_text(_SETTINGS, json.dumps(settings))
        return cls(spark, path)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours, excluding its own id.

        The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact
        distance in double precision. Ties are broken by the smaller id.
        """
        queries = _filter_valid_vectors(queries)
        results = [self._spark.createDataFrame([], _FOUND).limit(0)]
        for length, settings in self.settings.items():
            space = _VectorSpace(self._spark, self._folder, length)
            results.append(
                space.search(queries.where(f"length = {length}"), settings, k)
            )
        nearest = _select_top_k(reduce(DataFrame.union, results), k)
        return nearest.select("query_id", "rank", "vec_id", "score")


class _VectorSpace:
    """The pivots and shards for the vectors of one dimension."""

    def __init__(self, spark: SparkSession, index: Folder, length: int):
        self._spark = spark
        self._folder = index.child(f"length_{length}")

    @cached_property
    def _pivots(self) -> Broadcast[np.ndarray]:
        """The pivot matrix, broadcast to the executors. It has at most `MAX_PIVOTS` rows."""
        pivot_table = (
            self._spark.read.parquet(self._folder / "pivots").toArrow().sort_by("lot")
        )
        return self._spark.sparkContext.broadcast(to_matrix(pivot_table["vector"]))

    def fill(
        self,
        vectors: DataFrame,
        count: int,
        distinct_count: int,
        depth: int,
        shard_size: int,
    ) -> IndexSettings:
        """Sample the pivots, write the shards, and return settings for an exhaustive search."""
        num_pivots = min(max(4 * math.isqrt(count), MIN_PIVOTS), MAX_PIVOTS)
        pivot_sample = _sample_distinct_values(
            vectors.select("vector"), "vector", num_pivots, distinct_count
        )
        write_table(pivot_sample, self._folder / "pivots")
        pivots, depth = self._pivots, min(depth, len(self._pivots.value))

        def find_home_pivot(column: pa.Array) -> pa.Array:
            return pa.array(
                find_nearest_pivots(to_matrix(column), pivots.value, 1)[:, 0],
                pa.int32(),
            )

        with ScratchDir(self._spark, "homes") as scratch:
            assigned = scratch.table(
                vectors.withColumn("home", arrow_udf(find_home_pivot, "INT")("vector"))
            )
            sizes = dict(assigned.groupBy("home").count().collect())
            sizes = [sizes.get(pivot, 0) for pivot in range(len(pivots.value))]
            layout = IndexSettings(depth, shard_size, sizes, len(sizes), count)
            shards = assigned.withColumn("shard", _assign_shard(layout)).groupBy(
                "shard"
            )
            indexed = shards.applyInArrow(
                lambda shard: build_inverted_files(shard, pivots.value, depth),
                SHARD_SCHEMA,
            )
            write_table(indexed, self._folder / "shards")
        return layout

    def tuned(
        self, layout: IndexSettings, sample: DataFrame, k: int, recall: float
    ) -> IndexSettings:
        """Return ``layout`` with probes and shortlist reduced to what ``recall`` at ``k`` requires."""
        ground_truth = checkpoint_to_storage(
            _select_top_k(self.search(sample, layout, k), k), "tuning"
        ).collect()
        if not ground_truth:
            return layout
        queries = sample.toArrow()
        permutations = find_nearest_pivots(
            to_matrix(queries["vector"]), self._pivots.value, layout.probes
        )
        pivot_ranks = dict(
            zip(queries["vec_id"].to_pylist(), np.argsort(permutations), strict=True)
        )
        required = (
            np.array(
                [
                    (pivot_ranks[row.query_id][row.home], row.place)
                    for row in ground_truth
                ]
            )
            + 1
        )
        cutoffs = np.quantile(required, (1 + recall) / 2, axis=0, method="higher")
        (probes, shortlist), measured_recall = (
            cutoffs.tolist(),
            (required <= cutoffs).all(axis=1).mean(),
        )
        return replace(
            layout, probes=probes, shortlist=shortlist, recall=float(measured_recall)
        )

    def search(self, queries: DataFrame, settings: IndexSettings, k: int) -> DataFrame:
        """Return each query's nearest neighbours from every shard it probes.

        A query's head and target shards are computed once and stored as columns. To limit skew,
        the queries for a hot shard are salted into blocks of about `QUERIES_PER_BLOCK`, and the
        shard is replicated for each block.
        """
        pivots = self._pivots
        empty_result = to_arrow_schema(StructType.fromDDL(_FOUND)).empty_table()
        shortlist_size = max(settings.shortlist, 2 * k)

        def route_batch(column: pa.Array) -> pa.Array:
            return _route_queries(to_matrix(column), pivots.value, settings)

        def search_block(shard: pa.Table, block_queries: pa.Table) -> pa.Table:
            search_args = len(settings.home_sizes), settings.depth, shortlist_size, k
            return pa.concat_tables(
                [empty_result, *search_shard(shard, block_queries, *search_args)]
            )

        routed = queries.withColumn("route", arrow_udf(route_batch, _ROUTE)("vector"))
        routed = checkpoint_to_storage(
            routed.select("vec_id", "vector", "route.*"), "routes"
        )
        shard_queries = routed.selectExpr(
            "vec_id", "vector", "head", "explode(shards) AS shard"
        )
        num_blocks = ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks")
        block_counts = checkpoint_to_storage(
            one_file_per_core(shard_queries.groupBy("shard").agg(num_blocks)), "blocks"
        )
        shard_queries = join_lookup(
            shard_queries, block_counts, ["shard"], spread="vec_id"
        ).selectExpr(
            "shard AS visited",
            "pmod(hash(vec_id), blocks) AS block",
            "vec_id",
            "vector",
            "head",
        )
        shards = self._spark.read.schema(SHARD_SCHEMA).parquet(self._folder / "shards")
        replicas = join_lookup(
            shards, block_counts, ["shard"], spread="vec_id"
        ).selectExpr(*shards.columns, "explode(sequence(0, blocks - 1)) AS block")
        cogrouped = replicas.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("visited", "block")
        )
        return cogrouped.applyInArrow(search_block, _FOUND)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    valid_vectors = deduplicate_by_key(vectors, "vec_id", "vector").where(is_valid)
    return valid_vectors.withColumn("length", size("vector"))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _sample_distinct_values(
    rows: DataFrame, column: str, sample_size: int, distinct_count: int
) -> DataFrame:
    """Sample one row for each of up to ``sample_size`` distinct values of ``column``.

    Values are chosen by their normalized hash, returned as ``lot``. ``distinct_count`` is the
    column's approximate cardinality.
    """
    hashed = rows.withColumn("lot", xxhash64(column) / 2.0**64 + 0.5)
    candidates = hashed.where(col("lot") * distinct_count <= 2 * sample_size)
    return candidates.dropDuplicates(["lot"]).orderBy("lot").limit(sample_size)


def _assign_shard(settings: IndexSettings) -> Column:
    """Range-partition vectors into even shards by ``home`` pivot, and by id hash within a pivot."""
    offsets = f"array({', '.join(f'{offset}L' for offset in lengths_to_offsets(settings.home_sizes))})"
    position = f"{offsets}[home] + pmod(xxhash64(vec_id), {offsets}[home + 1] - {offsets}[home])"
    return expr(f"int(({position}) DIV {settings.shard_size})")


def _route_queries(
    queries: np.ndarray, pivots: np.ndarray, settings: IndexSettings
) -> pa.Array:
    """Return each query's nearest pivots (``head``) and the ``shards`` to probe."""
    nearest = find_nearest_pivots(queries, pivots, max(settings.depth, settings.probes))
    first_shards, shard_counts = settings.shard_ranges()
    probed = nearest[:, : settings.probes]
    shards = [
        np.unique(ranges(first_shards[pivot_ids], shard_counts[pivot_ids]))
        for pivot_ids in probed
    ]
    heads = pa.array(list(nearest[:, : settings.depth]), pa.list_(pa.int16()))
    columns = [heads, pa.array(shards, pa.list_(pa.int32()))]
    return pa.StructArray.from_arrays(columns, ["head", "shards"])
