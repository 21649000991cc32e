"""Tests for deliveries using local directories, non-local file systems and pre-load validation hooks."""

import io
import random

import pytest
from pyspark.sql.functions import lit

from starmart.analysis.consistency import consistency_report
from starmart.cli import main
from starmart.operators.screening import only, without
from starmart.plans.builds import LoadPaths, load_delivery
from starmart.plans.file_history import file_line_changes, file_version_restore
from starmart.plans.landing import landing_refresh
from starmart.plans.restaging import changed_file_restage
from starmart.plans.staging import stage, stage_files
from starmart.plans.warehouse import Warehouse
from starmart.quality.files import landed_file_audit, manifest_check
from starmart.schemas import FACTS, RAW_STATE, STATE_NAMES, Table
from starmart.sources.archives import StorageError, iter_member_blocks
from starmart.sources.layouts import Layout
from tests.awkward import STATE_HEADER, md5, build_zip_archive
from tests.helpers import create_dataframe, collect_tuples

RECORD_COUNT = 60_000
# Larger than one block, with newlines inside quoted fields.
STATE_CSV = STATE_HEADER + b"".join(
    b'%d,"A\nda",1910,F,NJ,7\n' % row for row in range(RECORD_COUNT)
)
NATIONAL_CSV = b'Id,Name,Year,Gender,Count\n1,"A\nda",1910,F,500000\n2,Bo,1910,M,-9\n'
FILES = {"StateNames.csv": STATE_CSV, "NationalNames.csv": NATIONAL_CSV}


@pytest.fixture(scope="module")
def loose_dir(tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("loose")
    (delivery_dir / "StateNames.csv.zip").write_bytes(
        build_zip_archive({"StateNames.csv": STATE_CSV})
    )
    (delivery_dir / "NationalNames.csv").write_bytes(NATIONAL_CSV)
    (delivery_dir / "hashes.txt").write_text(
        "\n".join(f"{md5(FILES[name])} {name}" for name in FILES)
    )
    return str(delivery_dir)


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total data size of its shuffle exchanges in bytes."""
    df.collect()
    shuffle_bytes = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_bytes += node.metrics().apply("dataSize").value()
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_bytes


def test_delivery_directory_is_analyzed_audited_archived_and_restored(
    spark, loose_dir, tmp_path
):
    report_df = consistency_report(spark, loose_dir).select(
        "count_state", "count_national"
    )
    assert set(collect_tuples(report_df)) == {(7 * RECORD_COUNT, 500_000), (None, -9)}
    audit_df = landed_file_audit(spark, loose_dir).select("records", "is_sound")
    assert set(collect_tuples(audit_df)) == {(RECORD_COUNT, True), (2, True)}
    assert manifest_check(spark, loose_dir).where("is_current").count() == 2
    lines_added_df = file_line_changes(spark, loose_dir).select(
        "file_name", "lines_added"
    )
    assert dict(collect_tuples(lines_added_df)) == {
        name: content.count(b"\n") for name, content in FILES.items()
    }
    file_version_restore(spark, loose_dir, landing=str(tmp_path))
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == FILES


def test_restaging_an_unchanged_delivery_writes_nothing(spark, loose_dir, tmp_path):
    assert (
        changed_file_restage(spark, loose_dir, str(tmp_path)).count()
        == RECORD_COUNT + 2
    )
    paths_before = set(tmp_path.rglob("*"))
    assert (
        changed_file_restage(spark, loose_dir, str(tmp_path))
        .where("restaged")
        .isEmpty()
    )
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    ("pick", "listed", "left"), [(only, 3, 3), (only, 97, 97), (without, 3, 97)]
)
def test_filtering_files_shuffles_few_bytes(shuffling_spark, pick, listed, left):
    rows = [(f"f{i}", random.Random(i).randbytes(10_000)) for i in range(100)]
    files_df = create_dataframe(
        shuffling_spark, {"file_name": "string", "file_bytes": "binary"}, rows
    )
    filtered_df = pick(
        files_df,
        create_dataframe(shuffling_spark, {"file_name": "string"}, rows[:listed]),
    )
    assert measure_shuffle_bytes(filtered_df) < 50_000 and filtered_df.count() == left


def test_landing_uses_non_local_default_file_system(spark, loose_dir, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./mounted", tmp_path.as_uri())
    hadoop_conf.set("fs.viewfs.mounttable.cluster.linkFallback", "file:///")
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        for status in ("fetched", "skipped"):
            report_df = landing_refresh(spark, loose_dir, landing="/mounted/landing")
            assert collect_tuples(report_df.select("status")) == [(status,)] * 2
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
    assert {file.name for file in (tmp_path / "landing").iterdir()} == set(FILES)


def test_read_timeout_is_not_treated_as_corrupt_archive():
    class TimeoutStream(io.BytesIO):
        def read(self, size=-1):
            raise TimeoutError

    with pytest.raises(StorageError):
        list(
            iter_member_blocks(
                TimeoutStream(build_zip_archive({"a.csv": b"sound"})), "a.csv"
            )
        )


def test_failed_validation_leaves_nothing_staged_and_prepared_rows_load(
    spark, warehouse, loose_dir, tmp_path
):
    paths = LoadPaths(loose_dir, str(tmp_path / "landing"), warehouse.root)
    with pytest.raises(SystemExit, match="input rules"):
        main(
            [
                "load-files",
                "--validate",
                *(f"--{k}={v}" for k, v in paths._asdict().items()),
            ]
        )
    assert warehouse.read(FACTS).isEmpty() and not list(
        tmp_path.glob("warehouse/raw_*")
    )

    load_delivery(
        spark, paths, prepare=lambda raw: raw._replace(state=raw.state.limit(3))
    )
    query = "SELECT sum(births) AS births FROM f_name_counts"
    main(["sql", f"--warehouse={warehouse.root}", "--into=all_births", query])
    reopened = Warehouse(spark, warehouse.root)
    assert collect_tuples(reopened.read(Table("all_births", {"births": "bigint"}))) == [
        (21,)
    ]


def test_clean_up_drops_leftover_staging_table_and_lists_its_paths(
    spark, warehouse, capsys
):
    stage(
        warehouse, RAW_STATE, create_dataframe(spark, STATE_NAMES.columns, [(1, "Ada")])
    )
    staging_paths = warehouse.folders(RAW_STATE)
    main(["clean-up", f"--warehouse={warehouse.root}"])
    assert (
        not warehouse.exists(RAW_STATE)
        and capsys.readouterr().out.split() == staging_paths
    )


def test_custom_layout_is_staged_using_its_header_mapping(spark, warehouse):
    table = Table("raw_name_days", {"first_name": "string", "day": "bigint"})
    layout = Layout(
        "days", "days", table, ("day",), {"first_name": "Saint", "day": "Feast"}
    )
    content = lit(b"Feast,Saint\n17,Ada\nsoon,Bo\n").alias("file_bytes")
    files_df = spark.range(1).select(lit("days.csv").alias("file_name"), content)
    stage_files(warehouse, files_df, [layout])
    assert collect_tuples(warehouse.read(table)) == [("Ada", 17)]
