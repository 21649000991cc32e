"""Small synthetic test tables in which almost every row is an edge case.

Values are sampled from small pools to cover combinations of nulls, ties, duplicates and hot keys.
"""

import hashlib
import io
import random
import zipfile
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from starmart import schemas
from tests.helpers import create_arrow_table

LONGEST, TOO_LONG = "L" * 255, "L" * 256
NAMES = [
    *(
        "Ada",
        "ada",
        "ADA",
        "Ada ",
        "\N{NO-BREAK SPACE}Ada",
        "Adam",
        "Adan",
        "Aidan",
        "Bo",
        "Nan",
    ),
    *(
        "Zo\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Zoe\N{COMBINING ACUTE ACCENT}",
        "Zoe",
        "Mara",
    ),
    *(
        "\N{GOTHIC LETTER AHSA}da",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}da",
        "Quill",
        "Sarah",
    ),
    *("", " ", LONGEST, TOO_LONG, None),
]
SKEWED_NAMES = NAMES + ["Unnamed"] * 10
YEAR_VALUES = [1979, 1980, 1981, 1982, 1990, 2017, 2018, 2019] * 3 + [
    None,
    -1,
    999,
    1000,
    9999,
    2**40,
]
GENDER_VALUES = ["M", "F"] * 5 + ["other", "U", "m", "F ", "", None]
STATE_CODES = ["AF", "OG", "LW", "JF"] * 3 + ["ZB", "af", "anonymized", None]
BIRTH_COUNTS = [
    5,
    5,
    6,
    6,
    10,
    12,
    20,
    249,
    250,
    255,
    256,
    900,
    4,
    1,
    0,
    -7,
    None,
    None,
]
BASE_TIMESTAMP = datetime(2024, 3, 1, 23, 30)

STATE_HEADER = b"Id,Name,Year,Gender,State,Count\n"
FILES = {
    "StateNames-1.csv": STATE_HEADER
    + b"1,Ada,2020,F,AF,7\n1,Ada,2020,F,AF,7\n2,Nan,2020,U,LW,5",
    "StateNames-2.csv": (
        b'\xef\xbb\xbf\r\n"Count",State,Gender,Year,Name,Id,Remark\r\n'
        b'9,LW,M,2021,"Bo, ""Jr""",3,"two\r\nlines"\r\n\r\nNA,AF,other,2021, Bo ,x4,\r\n'
        b'"",anonymized,M,2022,Bo,-5,\r\n7,"NULL",F,98,"n/a",006,\r\n'
    ),
    "StateNames-3.csv": STATE_HEADER
    + (
        b"1,Zoe,2020,F,AF,12a\n2,Zoe,2020,F,AF,7.5\n3,Zoe,2020,F,AF,+7\n4,Zoe,2020,F,AF, 7\n"
        b'5,Zoe,2020,F,AF,9223372036854775808\n6,Zoe,2020,F,AF,"7\n"\n7,Zoe,2020,F,AF\n'
        b'8,Zoe,2020,F,AF,7,7\n \n""\n,,,,,\n9,'
        + TOO_LONG.encode()
        + b",2020,F,AF,7\n10,Mara,20"
    ),
    "StateNames-4.csv": b"Id,Label,Year,Gender,Count\n1,Ada,2020,F,7\n",
    "StateNames-5.csv": b"",
    "StateNames-55.csv": b"",
    "StateNames-6.csv": STATE_HEADER,
    "StateNames-7.csv": b"Name,Year,Gender,State,Count\nSarah,2023,F,ZB,8\nQuill,2023,M,OG,\n",
    "StateNames-8.csv": STATE_HEADER + b'8,"Un\nnamed",2023,M,JF,6\n' * 12_000,
    "NationalNames-1.csv": (
        b"Id,Name,Year,Gender,Count,State\n1,Ada,2020,F,30,AF\n2,Ada,2021,F,,AF\n3,Bo,2022,M,8,AF\n"
        b"4,Nan,2020,U,6,AF\n5,Nan,2020,,7,AF\n6,Lost,2020,M,9,AF\n7,Quill,2023,M,11,AF\n"
    ),
    "NationalNames-2.csv": b"\n\r\n",
    "data-1.csv": b'Name,Meaning\nAda,"noble, ""kind""\n\nand more"\nNA,none\nBo\nZo\xc3\xa9,\n',
    "data-2.csv": b'Name\n""\nSarah\n\nSarah\n',
    "data-3.csv": b"Label,Meaning\nNan,x\n",
    "notes.txt": b"not a table\r\r\n\xff\xfe\n",
    "../escape.csv": b"stays inside\n",
}


def build_zip_archive(members):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return archive.getvalue()


def md5(content):
    return hashlib.md5(content).hexdigest()


def _build_file_tables():
    source_files = dict(FILES)
    file_2 = "StateNames-2.csv"
    file_3 = "StateNames-3.csv"
    source_files[f"{file_2}.zip"] = build_zip_archive(
        {"readme": b"x", file_2: source_files[file_2]}
    )
    source_files[file_2] = b"overridden by the archive"
    source_files[f"{file_3}.zip"] = build_zip_archive(
        {file_3: source_files.pop(file_3)}
    )
    source_files["StateNames-9.csv.zip"] = build_zip_archive(
        {"StateNames-9.csv": STATE_HEADER}
    )[:-30]
    source_files["StateNames-10.csv.zip"] = build_zip_archive(
        {"other.csv": STATE_HEADER}
    )
    source_files["StateNames-10.csv"] = FILES["StateNames-1.csv"]
    corrupt_archive = bytearray(
        build_zip_archive({"StateNames-11.csv": STATE_HEADER * 3})
    )
    corrupt_archive[55] ^= 0xFF
    source_files["StateNames-11.csv.zip"] = bytes(corrupt_archive)

    landed_files = {
        name: content for name, content in FILES.items() if name != "StateNames-6.csv"
    }
    landed_files["StateNames-1.csv"] = (
        STATE_HEADER + b"2,Nan,2020,U,LW,5\r\n1,Ada,2020,F,AF,7\nold\n"
    )
    landed_files["data-2.csv"] = b'Name\nSarah\r\nSarah\n""'
    landed_files["notes.txt"] = b"not a table\r\n\xff\xfd\n"
    landed_files["StateNames-9.csv"] = landed_files["StateNames-gone.csv"] = FILES[
        "StateNames-1.csv"
    ]

    checksums = {name: md5(content) for name, content in FILES.items()}
    manifest = [
        *("", "# checksums"),
        f"{checksums['StateNames-1.csv']}  out/StateNames-1.csv",
        f"MD5 ({file_2}) = {checksums[file_2]} and {file_3}:ab{checksums[file_3]}cd {checksums[file_2]} {file_2}",
        *[f"StateNames-4.csv,{checksums['StateNames-4.csv']}"] * 2,
        f"xStateNames-5.csv.bak {checksums['StateNames-5.csv']}",
        f"StateNames-7.csv {checksums['StateNames-7.csv'].upper()}",
        f"StateNames-8.csv {checksums['StateNames-6.csv']}",
        f"StateNames-9.csv {checksums['StateNames-1.csv']}",
        f"data-1.csv {checksums['data-1.csv']}",
    ]

    def add_timestamps(files, step_hours):
        return [
            (*file, BASE_TIMESTAMP + timedelta(hours=step_hours * i % 50))
            for i, file in enumerate(files.items())
        ]

    return [
        (schemas.SOURCE_FILES, add_timestamps(source_files, 7)),
        (schemas.LANDED_FILES, add_timestamps(landed_files, 11)),
        (schemas.MANIFEST_LINES, [(line,) for line in manifest]),
    ]


def _build_row_tables():
    choice = random.Random(7).choice
    row_ids = [None, *range(900)]

    def sample_rows(count, *pools):
        rows = [tuple(choice(pool) for pool in pools) for _ in range(count)]
        return rows + rows[: count // 10] + rows[:1] * (count // 10)

    state_rows = sample_rows(
        1200,
        row_ids,
        SKEWED_NAMES,
        YEAR_VALUES,
        GENDER_VALUES,
        STATE_CODES,
        BIRTH_COUNTS,
    )
    state_rows += [(1, "Bo", 1960, "M", "AF", None), (2, "Bo", 1960, "M", "AF", 9)]
    state_rows += [
        (3, "Bo", 1961, "M", "anonymized", None),
        (4, "Refused", 0, "M", "AF", 5),
    ]
    national_rows = sample_rows(
        600,
        row_ids,
        [*SKEWED_NAMES, "Lost"],
        [*YEAR_VALUES, 1950],
        GENDER_VALUES,
        BIRTH_COUNTS,
    )
    national_rows += [(1, "Bo", 1961, "M", 8)]

    origins = [
        "unknown",
        "Jewish",
        "Velmic",
        "Z\N{LATIN SMALL LETTER E WITH ACUTE}phoran",
        None,
    ]
    members = [name for name in NAMES if name not in ("Quill", "Adan", LONGEST)]
    members += ["Unnamed", "Ada", "Sarah", None]
    names = [(3 * i + 1, name, choice(origins)) for i, name in enumerate(members)]
    id_by_name = {name: name_id for name_id, name, _ in names}
    name_ids = (
        [name[0] for name in names]
        + [id_by_name["Unnamed"]] * 10
        + [None, 2, names[-1][0] + 1]
    )
    dates = [date(year, 1, 1) for year in (1975, 1979, 1980, 1981, 1985)] * 3
    dates += [None, date(1980, 7, 1), date(1982, 7, 1)]
    gender_ids = [0, 1] * 4 + [2, 9, None]
    state_ids = [0, 1, 2, 3, 1, 2, 3, 9, None]
    facts = sample_rows(700, name_ids, dates, gender_ids, state_ids, BIRTH_COUNTS)
    facts += [
        (id_by_name["Bo"], date(1960, 1, 1), 0, 1, births) for births in (9, None)
    ]
    facts += [
        (id_by_name["Bo"], date(1955, 1, 1), 0, state_id, 3 - 2 * state_id)
        for state_id in (1, 2)
    ]

    start_times = [datetime(year, 1, 1) for year in range(1974, 1987)]
    start_times += [
        None,
        datetime(1979, 12, 31, 23, 59),
        datetime(1980, 1, 1, 0, 0, 0, 1),
    ]
    update_values = sample_rows(250, [*SKEWED_NAMES, "Newcomer"], origins, start_times)
    updates = [(i, *row, BASE_TIMESTAMP) for i, row in enumerate(update_values)]

    states = [(0, "anonymized", "anonymized"), (1, "AF", "Aven"), (2, "OG", "O" * 32)]
    states += [(3, "LW", "Lorn"), (4, "JF", "Jorn"), (6, "GG", "Glim")]
    origin_names = [
        "Ada",
        "Ada",
        "zo\N{LATIN SMALL LETTER E WITH ACUTE}",
        "MARA",
        " mara",
        "Quill",
    ]
    origin_names += [" ", None, TOO_LONG, "Nobody"]
    return [
        (schemas.STATE_NAMES, state_rows),
        (schemas.NATIONAL_NAMES, national_rows),
        (schemas.ORIGIN_NAMES, [(name, "a meaning") for name in origin_names]),
        (schemas.ORIGIN_UPDATES, updates + updates[::9]),
        (schemas.NAMES, names),
        (schemas.FACTS, [(2 * i + 5, *fact) for i, fact in enumerate(facts)]),
        (schemas.STATES, states),
        (
            schemas.STATE_LIST,
            [*states[:2], (3, "LW", "Lornwold"), states[4], (5, "ZB", "Zarbeck")],
        ),
        (schemas.GENDERS, [(2, "other"), (1, "F"), (0, "M")]),
    ]


def write_table(data_dir, table, rows, files=1):
    """Write rows to the table's Parquet directory, truncating the schema to the row width."""
    columns = dict(list(table.columns.items())[: len(rows[0]) if rows else None])
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True)
    for part in range(files):
        pq.write_table(
            create_arrow_table(columns, rows[part::files]),
            table_dir / f"{part}.parquet",
        )


def write_edge_case_tables(data_dir):
    for table, rows in _build_row_tables() + _build_file_tables():
        write_table(data_dir, table, rows, files=3)


def write_empty_tables(data_dir):
    """Write empty tables, populating only the static dimensions."""
    static_dimensions = (schemas.STATES, schemas.STATE_LIST, schemas.GENDERS)
    for table, rows in _build_row_tables() + _build_file_tables():
        write_table(data_dir, table, rows if table in static_dimensions else [])
