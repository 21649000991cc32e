"""End-to-end CLI tests, from source file ingestion to query results."""

import pyarrow.parquet as pq
import pytest

from starmart.catalog import discover_queries
from starmart.cli import main
from starmart.marts.cube import CUBE
from starmart.marts.dashboard import EXTRACT
from starmart.plans.landing import LANDING_REPORT
from starmart.schemas import FACTS
from tests.awkward import STATE_HEADER, md5, build_zip_archive
from tests.helpers import assert_same_rows, read_table_rows, collect_tuples


def test_load_files_is_idempotent_and_supports_downstream_commands(
    spark, warehouse, tmp_path, capsys
):
    delivery_dir = tmp_path / "new delivery"
    delivery_dir.mkdir()
    state_csv = STATE_HEADER + b"1,Ada,1910,F,NJ,7\n"
    national_csv = "Id,Name,Year,Gender,Count\n1,Ada,1880,F,9\n2,Ada,1910,F,20\n"
    (delivery_dir / "StateNames.csv.zip").write_bytes(
        build_zip_archive({"StateNames.csv": state_csv})
    )
    (delivery_dir / "NationalNames.csv").write_text(national_csv)
    (delivery_dir / "data 100%.csv").write_text("Name\nAda\n")
    (delivery_dir / "hashes.txt").write_text(
        f"MD5 (output/StateNames.csv) = {md5(state_csv)}\n"
    )

    warehouse_arg = f"--warehouse={warehouse.root}"
    for _ in range(2):
        main(
            [
                "load-files",
                f"--delivery={delivery_dir}",
                f"--landing={tmp_path}/landing",
                warehouse_arg,
            ]
        )
    assert dict(
        collect_tuples(warehouse.read(LANDING_REPORT).select("file_name", "status"))
    ) == {
        "StateNames.csv": "skipped",
        "NationalNames.csv": "hash_invalid",
        "data 100%.csv": "fetched",
    }

    capsys.readouterr()
    main(["compact", warehouse_arg])
    assert capsys.readouterr().out.splitlines() == warehouse.leftovers() != []
    main(["audit", warehouse_arg])
    capsys.readouterr()
    main(["publish", warehouse_arg, "--database=dashboard"])
    table_paths = dict(line.split() for line in capsys.readouterr().out.splitlines())
    expected_state_births = [("NJ", 1910, "New Jersey", 7, 1.0)]
    assert_same_rows(
        pq.read_table(table_paths["births_by_state"]), expected_state_births
    )
    assert warehouse.read(EXTRACT).count() == 2
    catalog_df = spark.table("dashboard.dashboard_extract").where("birth_year = 1880")
    assert collect_tuples(catalog_df.select("births")) == [(9,)]
    assert collect_tuples(
        warehouse.read(CUBE).where("rolled_up = 15").select("births")
    ) == [(16,)]

    query = """
        SELECT year(year_date), origin, state_long, births
        FROM f_name_counts JOIN d_names USING (name_id) JOIN d_states USING (state_id)
    """
    main(["sql", query, warehouse_arg, f"--out={tmp_path}/answer"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/answer"),
        [(1880, "Jewish", "anonymized", 9), (1910, "Jewish", "New Jersey", 7)],
    )

    def run_command(*command):
        main([*command, warehouse_arg, f"--out={tmp_path}/{command[0]}"])
        return collect_tuples(pq.read_table(tmp_path / command[0]))

    assert run_command("run", "births_by_state") == expected_state_births
    assert run_command("sql", "SELECT count(*) FROM landing_report") == [(3,)]
    selected_rows = run_command(
        "select", "--name=^A", "--genders", "M", "F", "--years", "1900", "1910"
    )
    assert selected_rows == [("NJ", "Ada", "F", 1910, "New Jersey", 7)]
    main(["tables", warehouse_arg])
    table_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {
        "f_name_counts",
        "quarantine_records",
        *table_paths,
    } <= table_names and "raw_data" not in table_names


@pytest.mark.parametrize(
    "listed, fault", [(False, "did not land validly"), (True, "lack needed columns")]
)
def test_strict_mode_loads_no_rows_from_invalid_delivery(
    warehouse, tmp_path, listed, fault
):
    files = {
        "StateNames-1.csv": STATE_HEADER + b"1,Ada,1910,F,NJ,7\n",
        "StateNames-2.csv": b"Id\n",
    }
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    for name, content in files.items():
        (delivery_dir / name).write_bytes(content)
    manifest_lines = [f"{md5(content)} {name}\n" for name, content in files.items()]
    (delivery_dir / "hashes.txt").write_text(
        "".join(manifest_lines if listed else manifest_lines[:1])
    )

    path_args = [f"--delivery={delivery_dir}", f"--landing={tmp_path}/landing"]
    with pytest.raises(SystemExit, match=f"1 files {fault}, such as StateNames-2.csv"):
        main(["load-files", *path_args, f"--warehouse={warehouse.root}", "--strict"])
    assert warehouse.read(FACTS).isEmpty()


@pytest.mark.parametrize(
    "job", ["files_to_warehouse", "stream_top_names", "stream_file_ingest"]
)
def test_missing_input_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        main(["run", job, f"--data={tmp_path}"])


def test_invalid_warehouse_path_does_not_fall_back_to_data_dir(
    spark, small_dir, tmp_path
):
    with pytest.raises(LookupError):
        main(
            [
                "run",
                "births_by_state",
                f"--data={small_dir}",
                f"--warehouse={tmp_path}/typo",
            ]
        )


def test_load_tables_extends_star_schema_and_checks_fail_on_invalid_data(
    warehouse, small_dir
):
    warehouse_arg = f"--warehouse={warehouse.root}"
    data_arg = f"--data={small_dir}"
    with pytest.raises(SystemExit, match="violated"):
        main(["validate", data_arg])
    main(["load-tables", data_arg, warehouse_arg, "--guard=cell"])
    facts = {fact[:6] for fact in collect_tuples(warehouse.read(FACTS))}
    assert set(read_table_rows(small_dir, FACTS.name)) < facts
    with pytest.raises(SystemExit, match="violated"):
        main(["audit", warehouse_arg])


def test_named_job_resumes_from_warehouse_state(spark, warehouse, small_dir, tmp_path):
    args_file = tmp_path / "settings"
    args_file.write_text(f"--data={small_dir}\n--warehouse={warehouse.root}\n")
    for run in ("first", "second"):
        main(["run", "national_topup_load", f"@{args_file}", f"--out={tmp_path}/{run}"])
    assert not spark.read.parquet(f"{tmp_path}/first").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/second").isEmpty()
    with pytest.raises(SystemExit, match="takes no --warehouse"):
        main(["run", "null_profile", f"@{args_file}"])


def test_consistency_writes_each_result(spark, small_dir, tmp_path):
    main(["consistency", f"--data={small_dir}", f"--out={tmp_path}"])
    assert len(list(tmp_path.iterdir())) == 6
    expected_df = discover_queries()["worst_deviations"](spark, small_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/worst"), expected_df)


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
