from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import rand

from starmart.schemas import FACTS, NAMES, SchemaError, Table
from starmart.sources.filesystem import FileSystem
from starmart.sources.scratch import materialize, scratch_scope, shared_folder
from starmart.sources.store import Batch, Store
from tests.helpers import assert_same_rows, create_dataframe, collect_tuples

NUMBERS = Table("numbers", {"id": "bigint"}, identity="id")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def numbers(store):
    return sorted(number for (number,) in collect_tuples(store.read(NUMBERS)))


def list_data_files(store):
    return set(Path(store.root).rglob("*.parquet"))


def test_create_initializes_empty_table_with_schema_and_defaults(spark, store):
    store.create(NAMES)
    assert store.read(NAMES).dtypes == list(NAMES.columns.items())
    assert store.read(NAMES).isEmpty()
    store.append(NAMES, spark.sql("SELECT 1 AS name_id, 'Ada' AS first_name"))
    store.create(NAMES)
    assert collect_tuples(store.read(NAMES)) == [(1, "Ada", "unknown")]


def test_missing_table_and_missing_column_raise(spark, store):
    with pytest.raises(LookupError):
        store.read(NAMES)
    with pytest.raises(SchemaError, match="first_name"):
        store.append(NAMES, spark.sql("SELECT 1 AS name_id"))


def test_adopt_rejects_missing_path(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.adopt(NUMBERS, str(tmp_path / "typo"))
    assert store.tables() == []


def test_replacing_table_from_itself_preserves_previous_snapshot(spark, store):
    store.append(NUMBERS, spark.range(3))
    snapshot_df = store.read(NUMBERS)
    store.replace(NUMBERS, snapshot_df.selectExpr("id + 10 AS id"))
    assert numbers(Store(spark, store.root)) == [10, 11, 12]
    assert_same_rows(snapshot_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("write", [Store.append, Store.replace])
def test_failed_write_raises_and_preserves_previous_version(spark, store, write):
    store.append(NUMBERS, spark.range(2))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('stop'), id) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        write(store, NUMBERS, failing_df)
    assert numbers(Store(spark, store.root)) == [0, 1]


def test_batch_replay_is_idempotent(spark, store):
    store.append(NUMBERS, spark.range(2), Batch("feed", 0))
    reopened_store = Store(spark, store.root)
    reopened_store.append(NUMBERS, spark.range(2), Batch("feed", 0))
    reopened_store.append(NUMBERS, spark.range(5, 6), Batch("other feed", 0))
    assert numbers(store) == [0, 1, 5]


def test_ids_of_deleted_rows_are_not_reused(spark, store):
    store.append(NUMBERS, spark.range(10))
    store.replace(NUMBERS, spark.range(2))
    store.append(NUMBERS, spark.range(0))
    assert Store(spark, store.root).last_id(NUMBERS) == 9


def test_replace_where_rewrites_only_matching_partitions(spark, store):
    def create_facts_df(*rows):
        return create_dataframe(
            spark,
            FACTS.columns,
            [(fact_id, 1, year_date) for fact_id, year_date in rows],
        )

    store.append(
        FACTS, create_facts_df((1, date(2000, 1, 1)), (2, date(2001, 1, 1)), (3, None))
    )
    original_files = list_data_files(store)
    store.replace_where(
        FACTS, "year(year_date) = 2001", create_facts_df((4, date(2001, 1, 1)))
    )
    assert_same_rows(store.read(FACTS).select("fact_id"), [(1,), (3,), (4,)])
    assert {path.parent.name for path in list_data_files(store) - original_files} == {
        "year_date=2001-01-01"
    }


def test_drop_deletes_only_files_written_by_same_store_instance(spark, store, tmp_path):
    external_path = str(tmp_path / "outside")
    spark.range(3).write.parquet(external_path)
    store.adopt(NUMBERS, external_path)
    store.append(NUMBERS, spark.range(3, 4))
    original_files = list_data_files(store)

    reopened_store = Store(spark, store.root)
    reopened_store.append(NUMBERS, spark.range(4, 5))
    reopened_store.drop(NUMBERS)
    reopened_store.drop(NUMBERS)
    assert not store.exists(NUMBERS)
    assert list_data_files(store) == original_files

    store.drop(NUMBERS)
    assert not list_data_files(store)
    assert spark.read.parquet(external_path).count() == 3


def test_vacuum_retains_current_version(spark, store):
    for size in (1, 2, 3):
        store.replace(NUMBERS, spark.range(size).coalesce(1))
    store.vacuum(NUMBERS, keep=1)
    assert len(list_data_files(store)) == 2
    assert numbers(store) == [0, 1, 2]


def test_reopened_store_reads_latest_version_and_lists_unreferenced_dirs(spark, store):
    for size in range(12):
        store.replace(NUMBERS, spark.range(size, numPartitions=1))
        assert Store(spark, store.root).read(NUMBERS).count() == size
    (current_file,) = store.read(NUMBERS).inputFiles()
    unreferenced_dirs = {
        str(file.parent)
        for file in list_data_files(store)
        if not current_file.endswith(file.name)
    }
    assert (
        Store(spark, store.root).leftovers() == sorted(unreferenced_dirs)
        and len(unreferenced_dirs) == 11
    )


def test_published_file_is_never_overwritten(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = str(tmp_path / "version")
    fs.publish_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with scratch_scope(spark):
        random_df = materialize(spark.range(5).select(rand().alias("value")))
        assert collect_tuples(random_df) == collect_tuples(random_df)
        path = Path(random_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists() and path.is_relative_to(shared_folder(spark))
    assert not path.exists()
