"""Tests for file landing, parsing and archiving. The malformed files are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from starmart.plans.file_history import (
    ARCHIVED_BYTES,
    archive_versions,
    restore_versions,
)
from starmart.plans.landing import refresh_landing
from starmart.plans.restaging import (
    PARSED_FILES,
    read_accepted_sources,
    restage_changed_files,
)
from starmart.plans.staging import REJECTED_RECORDS, SKIPPED_FILES, stage_files
from starmart.schemas import LANDED_FILES, MANIFEST_LINES, RAW_STATE, SOURCE_FILES
from starmart.sources.csv_files import (
    split_into_chunks,
    split_header,
    split_lines,
    split_records,
)
from starmart.sources.csv_ranges import (
    ends_in_quotes,
    read_lines,
    read_pieces,
    read_range,
)
from starmart.sources.landing_folder import LandingFolder
from starmart.sources.layouts import STATE_FILES
from starmart.sources.store import Store
from starmart.sources.tables import read_tables
from tests import by_hand
from tests.awkward import STATE_HEADER, md5
from tests.helpers import (
    Stopped,
    assert_same_rows,
    create_dataframe,
    fail_first_task_attempts,
    stopping_at,
    collect_tuples,
)


def generate_csv_files(seed):
    """Return random CSV files and their expected (file name, header, record) tuples."""
    rng = random.Random(seed)
    tokens = ["a", ",", '"', "\n", "\r\n", " ", "\\"]
    tokens += ["\N{GOTHIC LETTER AHSA}", "\N{LINE SEPARATOR}"]

    def generate_field():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    files, expected = [], []
    for i in range(60):
        header, *records = [
            [generate_field() for _ in range(rng.randrange(1, 4))]
            for _ in range(rng.randrange(1, 12))
        ]
        records.append(['long, "quoted"\n' * 20_000] if i == 0 else ["last"])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([header, *records])
        files.append(
            (str(i), buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"])))
        )
        expected += [(str(i), header, record) for record in records]
    return files, expected


@pytest.mark.parametrize("runs", [1, 3, 5000])
def test_csv_round_trip_preserves_records(spark, runs):
    files, expected = generate_csv_files(runs)
    parsed_df = split_records(
        split_header(
            split_into_chunks(
                create_dataframe(spark, LANDED_FILES.columns, files), runs
            )
        )
    )
    assert_same_rows(
        parsed_df.select("file_name", "header", "fields").dropna(), expected
    )


def test_split_lines_preserves_bytes_across_chunk_boundaries(spark):
    lines = [("\N{GOTHIC LETTER AHSA}" * length).encode() for length in range(1, 150)]
    contents = {
        "valid": b"\r\n".join(lines),
        "invalid": b"\n".join([*lines, b"\xff"]),
        "none": b"",
    }
    files_df = create_dataframe(spark, LANDED_FILES.columns, contents.items())
    expected = [(line.decode("latin-1"),) for line in [*lines, *lines, b"\xff"]]
    assert_same_rows(split_lines(files_df, runs=1).select("line"), expected)


@pytest.mark.parametrize("held_in", ["table", "folder"])
def test_stray_quote_does_not_merge_records_or_prevent_chunking(
    spark, tmp_path, held_in
):
    content = b'Name,Meaning\nO"Neil,x\n' + b'Ada,"two\nlines"\n"\n",\nBo,\n' * 200
    files_df = create_dataframe(spark, LANDED_FILES.columns, [("data.csv", content)])
    if held_in == "table":
        chunks_df = split_into_chunks(files_df, runs=5)
    else:
        folder = LandingFolder(str(tmp_path))
        chunks_df = folder.read_csv(folder.fill(files_df), 13)
    assert max(len(chunk) for _, chunk in collect_tuples(chunks_df)) < 100
    records_df = split_records(split_header(chunks_df)).select("fields").dropna()
    assert_same_rows(
        records_df, [(record,) for record in by_hand.csv_records(content)[1:]]
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 100])
def test_byte_range_reads_return_each_record_once(spark, tmp_path, range_bytes):
    files, expected = generate_csv_files(range_bytes)
    files.append(("blank start", b'\xef\xbb\xbf\r\n\n"a\nb",c\n\n1,2'))
    expected.append(("blank start", ["a\nb", "c"], ["1", "2"]))
    folder = LandingFolder(str(tmp_path))
    chunks_df = folder.read_csv(
        folder.fill(create_dataframe(spark, LANDED_FILES.columns, files)), range_bytes
    )
    parsed_df = split_records(split_header(chunks_df))
    assert_same_rows(
        parsed_df.select("file_name", "header", "fields").dropna(), expected
    )


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"a", b",", b'"', b"\n", b"\r\n"]), min_size=9),
    st.integers(1, 9),
)
def test_byte_range_reads_match_reference_parser(tokens, range_bytes):
    content = b"".join(tokens)
    stream = io.BytesIO(content)
    in_quotes = False
    records = []
    for start in range(0, len(content), range_bytes):
        records += by_hand.csv_records(
            read_range(stream, start, range_bytes, in_quotes)
        )[1:]
        in_quotes = ends_in_quotes(read_lines(stream, start, range_bytes)[1], in_quotes)
    assert records == by_hand.csv_records(content)[1:]
    parsed_chunks = map(by_hand.csv_records, read_pieces(stream, range_bytes))
    assert [record for chunk in parsed_chunks for record in chunk[1:]] == records


def test_unterminated_quote_does_not_prevent_chunking(spark, tmp_path):
    content = b'Name,Meaning\nAda,"open\n' + b"Bo,plain\n" * 40_000
    folder = LandingFolder(str(tmp_path))
    landed_files = folder.fill(
        create_dataframe(spark, LANDED_FILES.columns, [("data.csv", content)])
    )
    range_chunks = [
        chunk for _, chunk in collect_tuples(folder.read_csv(landed_files, 20_000))
    ]
    for chunks in (range_chunks, list(read_pieces(io.BytesIO(content), 20_000))):
        assert max(map(len, chunks)) < len(content) / 3
        assert sum(chunk.count(b"\n") - 1 for chunk in chunks) == 40_001


def test_large_file_is_split_across_partitions_and_reported_once(
    spark, warehouse, tmp_path
):
    files = [("StateNames-1.csv", b"Id,Year\n" + b"1,2020\n" * 10_000)]
    folder = LandingFolder(str(tmp_path / "landing"))
    chunks_df = folder.read_csv(
        folder.fill(create_dataframe(spark, LANDED_FILES.columns, files)), 500
    )
    partition_sizes_df = chunks_df.groupBy(spark_partition_id()).agg(
        F.sum(F.length("file_bytes"))
    )
    assert (
        max(size for _, size in collect_tuples(partition_sizes_df))
        < len(files[0][1]) / 4
    )
    stage_files(warehouse, chunks_df, [STATE_FILES])
    assert warehouse.read(SKIPPED_FILES).count() == 1


def test_staging_quarantines_malformed_input_and_overwrites_tables(spark, warehouse):
    truncated_csv = (
        STATE_HEADER + b'1,Ada,2020,F,AF,7\n2,Bo,20x,M,AF,7\n3,Bo,2020,M,AF,"7'
    )
    files = [
        ("StateNames-1.csv", truncated_csv),
        ("StateNames-2.csv", STATE_HEADER + b"4,Zo\xc3"),
        ("StateNames-3.csv", b"Id,Year,Gender,Count\n" + b"1,2020,F,7\n" * 3),
    ]
    for _ in range(2):
        stage_files(
            warehouse,
            create_dataframe(spark, LANDED_FILES.columns, files),
            [STATE_FILES],
        )
    assert collect_tuples(warehouse.read(RAW_STATE)) == [
        (1, "Ada", 2020, "F", "AF", 7, "StateNames-1.csv")
    ]
    assert collect_tuples(warehouse.read(SKIPPED_FILES)) == [
        ("state", "StateNames-3.csv", "Name,State")
    ]
    assert_same_rows(
        warehouse.read(REJECTED_RECORDS).drop("source"),
        [
            ("StateNames-1.csv", "not_an_integer", "2,Bo,20x,M,AF,7"),
            ("StateNames-1.csv", "broken_quoting", '3,Bo,2020,M,AF,"7'),
            ("StateNames-2.csv", "field_count", "4,Zo\N{REPLACEMENT CHARACTER}"),
        ],
    )


def test_landing_writes_only_inside_folder_and_skips_valid_files(
    spark, warehouse, awkward_dir, tmp_path
):
    path = tmp_path / "outer" / "landing"
    source_tables = read_tables(spark, awkward_dir, SOURCE_FILES, MANIFEST_LINES)

    def refresh():
        report_df = refresh_landing(
            warehouse, LandingFolder(path.as_uri()), *source_tables
        )
        return dict(collect_tuples(report_df.select("file_name", "status")))

    statuses = refresh()
    assert list(path.parent.iterdir()) == [path]
    written_contents = Counter(file.read_bytes() for file in path.iterdir())
    assert written_contents == Counter(
        by_hand.read_usable_source_contents(awkward_dir).values()
    )

    valid_files = {
        name
        for name in statuses
        if statuses[name] == "fetched" and not name.startswith("data")
    }
    mtimes = {name: (path / name).stat().st_mtime_ns for name in valid_files}
    assert len(valid_files) >= 3 and refresh() == statuses | dict.fromkeys(
        valid_files, "skipped"
    )
    assert mtimes == {name: (path / name).stat().st_mtime_ns for name in valid_files}


def test_landing_maps_unsafe_names_to_distinct_files(spark, tmp_path):
    names = ["", ".", "..", "%", "a/b", "a%2Fb", "x" * 300, "x" * 301]
    files = [(name, name.encode()) for name in names]
    LandingFolder(str(tmp_path)).fill(
        create_dataframe(spark, LANDED_FILES.columns, files)
    )
    assert sorted(file.read_text() for file in tmp_path.iterdir()) == sorted(names)


def test_landing_task_retries_do_not_duplicate_files(spark, tmp_path):
    files = {f"{i}.csv": b"x" * i for i in range(20)}
    files_df = create_dataframe(spark, LANDED_FILES.columns, files.items())
    landed_df = LandingFolder(str(tmp_path)).land(
        files_df.withColumn("is_archive", lit(False))
    )
    assert len(collect_tuples(fail_first_task_attempts(landed_df))) == len(files)
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == files


def test_restaging_parses_only_changed_files_and_recovers_from_interruption(
    spark, warehouse
):
    def restage(*births):
        files = [
            (f"StateNames-{i}.csv", STATE_HEADER + b"1,Ada,2020,F,AF,%d\n" % count)
            for i, count in enumerate(births)
        ]
        restaged_df = restage_changed_files(
            warehouse, create_dataframe(spark, LANDED_FILES.columns, files)
        )
        stored_df = read_accepted_sources(warehouse).state.orderBy("file_name")
        return restaged_df.count(), [
            count for (count,) in collect_tuples(stored_df.select("births"))
        ]

    assert restage(5, 6) == (2, [5, 6])
    assert restage(5, 7) == (1, [5, 7])
    with stopping_at(PARSED_FILES, 2), pytest.raises(Stopped):
        restage(9, 7)
    assert restage(5) == (1, [5, 7])


def test_archive_deduplicates_versions_and_supports_point_in_time_restore(
    spark, warehouse, tmp_path
):
    def archive_files(day, **files):
        source_rows = [
            (name, content, datetime(2024, 1, day)) for name, content in files.items()
        ]
        return archive_versions(
            Store(spark, warehouse.root),
            create_dataframe(spark, SOURCE_FILES.columns, source_rows),
            create_dataframe(spark, LANDED_FILES.columns, []),
        )

    archive_files(1, a=b"old", b=b"old")
    archive_files(2, a=b"new", b=b"")
    index_df = archive_files(3, a=b"old").selectExpr(
        "file_name", "md5_hex", "day(first_seen)", "is_latest"
    )
    versions = [("a", b"old", 1, True), ("a", b"new", 2, False)]
    versions += [("b", b"old", 1, False), ("b", b"", 2, True)]
    assert_same_rows(
        index_df, [(name, md5(content), *rest) for name, content, *rest in versions]
    )
    stored_df = warehouse.read(ARCHIVED_BYTES).drop("md5_hex", "block_no")
    assert_same_rows(stored_df, [version[:2] for version in versions])

    def restore_files(as_of):
        path = tmp_path / "restored"
        restore_versions(warehouse, LandingFolder(str(path)), as_of)
        return {file.name: file.read_bytes() for file in path.iterdir()}

    assert restore_files(datetime(2024, 1, 1, 12)) == {"a": b"old", "b": b"old"}
    assert restore_files(datetime(2024, 1, 2)) == {"a": b"new", "b": b""}
    assert restore_files(None) == {"a": b"old", "b": b""}
