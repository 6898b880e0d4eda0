"""Tests for the intermediate storage location and the supported source table layouts."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallybook.operators.orders.holds import build_order_facts
from tallybook.session import (
    SHARED_DIR_CONFIG_KEY,
    materialize,
    new_work_dir,
    get_shared_dir,
)
from tallybook.sinks.archive import Archive
from tallybook.sources.catalog import CatalogSource
from tallybook.sources.folder import FolderSource
from tallybook.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, make_df, explain_plan

SHOPS = [(1, 10), (2, 20), (3, None)]


def test_intermediate_results_use_configured_shared_dir(spark):
    shared_dir = Path(spark.sparkContext.getConf().get(SHARED_DIR_CONFIG_KEY))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before and df.count() == 3
    assert new_work_dir(spark, "test").startswith(spark.conf.get(SHARED_DIR_CONFIG_KEY))


def test_missing_shared_dir_raises_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(cluster_session)


def test_explicit_settings_override_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


@pytest.mark.parametrize("layout", ["plain", "partitioned", "archive"])
def test_batch_and_streaming_reads_match_for_every_layout(spark, tmp_path, layout):
    name = "transaction_shops"
    path = str(tmp_path / "transaction_shops.parquet")
    df = make_df(spark, SCHEMAS[name], SHOPS)
    if layout == "archive":
        Archive(spark, path, SCHEMAS[name], position="transaction_id").append(df)
    else:
        df.write.parquet(
            path, partitionBy="shop_id" if layout == "partitioned" else None
        )

    source = FolderSource(spark, str(tmp_path))
    output_path = str(tmp_path / "copy")
    writer = source.stream(name).writeStream.trigger(availableNow=True)
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(source.table(name), SHOPS)
    assert_same_rows(spark.read.parquet(output_path), SHOPS)


def test_streaming_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="accounts"):
        FolderSource(spark, str(tmp_path)).stream("accounts")


@pytest.mark.usefixtures("no_broadcast")
def test_bucketed_catalog_tables_join_without_shuffle(spark, data_root):
    source = FolderSource(spark, str(data_root / "sf0.001"))
    join_keys = {"shop_orders": "id", "order_timestamps": "order_id"}
    spark.sql("CREATE DATABASE bucketed")
    for name, key in join_keys.items():
        source.table(name).write.bucketBy(4, key).saveAsTable(f"bucketed.{name}")

    facts_df = build_order_facts(*CatalogSource(spark, "bucketed").snapshot(*join_keys))
    assert "Exchange" not in explain_plan(facts_df)
    assert_same_rows(facts_df, build_order_facts(*source.snapshot(*join_keys)))
