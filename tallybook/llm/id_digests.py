"""Checksums for arbitrarily long lists of ids."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array

# Ids that differ only in this many low-order bits are serialized together as one chunk.
ID_RANGE_BITS = 10

_GROUPS_PER_BATCH = 10_000


def id_list_digests(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Return the ``sha256`` of the sorted, comma-separated ids for each binary ``group_col`` value.

    Chunks of a list are sorted and serialized in parallel. SHA-256 is sequential, so a single task
    then streams each group's chunks through the hash without holding the full list in memory.
    """
    serialized_ids = array_join(sort_array(collect_list(id_col)), ",").alias("ids")
    chunk_id = shiftright(id_col, ID_RANGE_BITS).alias("stretch")
    chunks = df.groupBy(group_col, chunk_id).agg(serialized_ids)
    sorted_chunks = chunks.repartition(group_col).sortWithinPartitions(
        group_col, "stretch"
    )
    digests = sorted_chunks.select(group_col, "ids").mapInArrow(
        _digests, "group BINARY, sha256 STRING"
    )
    return digests.withColumnRenamed("group", group_col)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        {"group": key, "sha256": hash_chunks(chunks)}
        for key, chunks in groupby(rows, itemgetter(0))
    )
    for output_rows in batched(digests, _GROUPS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(output_rows)
