"""Every query with reference SQL returns exactly the same result as that SQL."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from tallybook.plans.registry import QUERIES
from tests.hard_tables import write_adversarial_tables
from tests.support import NO_BROADCAST_SETTINGS, Landing, assert_matches_sql

# Physical operators that cross join, run row-at-a-time Python UDFs, use one partition, or broadcast.
UNSCALABLE_OPERATORS = (
    "Cartesian",
    "NestedLoop",
    "BatchEvalPython",
    "SinglePartition",
    "BroadcastExchange",
)
# Query planning dominates the runtime on tables this small, so run several queries concurrently.
MAX_CONCURRENT_QUERIES = 6
# Session property that attributes a plan to its query, even from within a streaming query.
WATCHED_QUERY_PROPERTY = "tests.watchedQuery"


def find_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := find_reference_sql(name))}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_plans(spark):
    """Capture the physical plans of intermediate writes and checkpoints, keyed by query name."""
    plans = defaultdict(list)

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            df = get_df(self)
            if name := df.sparkSession.conf.get(WATCHED_QUERY_PROPERTY, None):
                plans[name].append(get_physical_plan(df))
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        df_class = type(spark.range(0))
        patch.setattr(
            df_class,
            "checkpoint",
            with_plan_capture(df_class.checkpoint, lambda df: df),
        )
        for name in ("save", "parquet"):
            write = with_plan_capture(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, write)
        yield plans


@pytest.fixture(scope="module")
def start_queries(request, spark, stored_plans):
    """Yield a function that submits a test's selected queries, each in its own Spark session."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, value)
        if settings:
            session.conf.set(WATCHED_QUERY_PROPERTY, name)
        result_df = QUERIES[name](session, data_dir)
        return result_df, result_df.toArrow()

    def submit_queries(test_func, data_dir, settings):
        cases = (item for item in request.session.items if item.function is test_func)
        names = [case.callspec.params["name"] for case in cases]
        return data_dir, {
            name: pool.submit(run_query, name, data_dir, settings) for name in names
        }

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample_tables(start_queries, data_root):
    return start_queries(test_on_sample_tables, str(data_root / "sf0.01"), {})


@pytest.fixture(scope="module")
def on_hard_tables(start_queries, spark, data_root, tmp_path_factory):
    landing = Landing(spark, tmp_path_factory.mktemp("hard_tables"))
    write_adversarial_tables(landing, data_root / "sf0.001")
    return start_queries(
        test_with_hot_keys_and_no_broadcasts, landing.path, NO_BROADCAST_SETTINGS
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_on_sample_tables(on_sample_tables, name):
    data_dir, futures = on_sample_tables
    _, arrow_table = futures[name].result()
    assert_matches_sql(arrow_table, data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_with_hot_keys_and_no_broadcasts(on_hard_tables, stored_plans, name):
    data_dir, futures = on_hard_tables
    result_df, arrow_table = futures[name].result()
    assert_matches_sql(arrow_table, data_dir, REFERENCE_SQL[name])
    plan = "".join([*stored_plans[name], get_physical_plan(result_df)])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
