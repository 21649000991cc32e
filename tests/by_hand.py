"""Single-process reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import duckdb

from starmart.analysis.consistency import consistency_report
from starmart.expected_sql import read_expected_sql
from starmart.schemas import STATE_NAMES
from tests.awkward import md5
from tests.helpers import create_arrow_table, read_table_rows

NULL_VALUES = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"}
REQUIRED_COLUMNS = {
    "StateNames": ["Id", "Name", "Year", "Gender", "State", "Count"],
    "NationalNames": ["Id", "Name", "Year", "Gender", "Count"],
    "data": ["Name"],
}


def landed(data_dir):
    return {
        name: content for name, content, _ in read_table_rows(data_dir, "landed_files")
    }


def read_source_files(data_dir):
    """Map each source file to (extracted bytes, published_at), with None bytes for a bad archive."""
    rows = read_table_rows(data_dir, "source_files")
    files = {
        name: (content, published_at)
        for name, content, published_at in rows
        if not name.endswith(".zip")
    }
    for name, content, published_at in rows:
        if name.endswith(".zip"):
            try:
                files[name[:-4]] = (
                    zipfile.ZipFile(io.BytesIO(content)).read(name[:-4]),
                    published_at,
                )
            except (zipfile.BadZipFile, zlib.error, KeyError):
                files[name[:-4]] = None, published_at
    return files


def read_usable_source_contents(data_dir):
    files = read_source_files(data_dir)
    return {
        name: content for name, (content, _) in files.items() if content is not None
    }


def csv_records(content):
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]


def _is_integer(text):
    return (
        text is None
        or bool(re.fullmatch("-?[0-9]+", text))
        and -(2**63) <= int(text) < 2**63
    )


def parse_valid_records(files, prefix, needed):
    """Yield (file name, values by column) for each record that passes staging validation."""
    int_columns = {"Id", "Year", "Count"} & set(needed)
    for name, content in files.items():
        header, *records = (name.startswith(prefix) and csv_records(content)) or [[]]
        for record in records if set(needed) <= set(header) else []:
            row = {
                key: None if text in NULL_VALUES else text
                for key, text in zip(header, record)
            }
            if len(record) == len(header) and all(
                _is_integer(row[key]) for key in int_columns
            ):
                yield name, row | {
                    key: row[key] and int(row[key]) for key in int_columns
                }


def stage_count_files(data_dir):
    columns = REQUIRED_COLUMNS["StateNames"]
    return [
        (
            source,
            name,
            *(row[key] if key in REQUIRED_COLUMNS[prefix] else None for key in columns),
        )
        for source, prefix in (("state", "StateNames"), ("national", "NationalNames"))
        for name, row in parse_valid_records(
            landed(data_dir), prefix, REQUIRED_COLUMNS[prefix]
        )
    ]


def stage_origin_files(data_dir):
    records = parse_valid_records(landed(data_dir), "data", ["Name"])
    return [(name, row["Name"], row.get("Meaning")) for name, row in records]


def changed_file_restage(data_dir):
    landed_files = landed(data_dir)
    latest = landed_files | read_usable_source_contents(data_dir)
    columns = [*REQUIRED_COLUMNS["StateNames"], "Meaning"]
    return [
        (name, source, *map(row.get, columns), landed_files.get(name) != latest[name])
        for source, prefix in zip(("state", "national", "origin"), REQUIRED_COLUMNS)
        for name, row in parse_valid_records(latest, prefix, REQUIRED_COLUMNS[prefix])
    ]


def stream_file_ingest(data_dir):
    groups = defaultdict(list)
    for name, row in parse_valid_records(
        landed(data_dir), "StateNames", REQUIRED_COLUMNS["StateNames"]
    ):
        groups[row["State"], row["Year"]].append((name, row["Count"] or 0))
    return [
        (*key, len(rows), len(dict(rows)), sum(births for _, births in rows))
        for key, rows in groups.items()
    ]


def landed_file_audit(data_dir):
    findings = []
    for name, content in landed(data_dir).items():
        for prefix in filter(name.startswith, REQUIRED_COLUMNS):
            header, *records = csv_records(content) or [[]]
            missing = ",".join(
                column for column in REQUIRED_COLUMNS[prefix] if column not in header
            )
            n_malformed = sum(len(record) != len(header) for record in records)
            is_valid = not (missing or n_malformed)
            findings.append(
                (name, missing, len(header), len(records), n_malformed, is_valid)
            )
    return findings


def landing_refresh(data_dir):
    manifest_lines = [line for (line,) in read_table_rows(data_dir, "manifest_lines")]
    landed_files = landed(data_dir)

    def has_valid_checksum(name, content):
        digest = md5(content)
        return sum(name in line and digest in line for line in manifest_lines) == 1

    report = []
    for name, (content, _) in read_source_files(data_dir).items():
        requires_checksum = not name.startswith("data")
        if (
            requires_checksum
            and name in landed_files
            and has_valid_checksum(name, landed_files[name])
        ):
            status = "skipped"
        elif content is None:
            status = "bad_archive"
        else:
            landed_files[name] = content
            status = (
                "hash_invalid"
                if requires_checksum and not has_valid_checksum(name, content)
                else "fetched"
            )
        metadata = (
            (md5(landed_files[name]), len(landed_files[name]))
            if name in landed_files
            else (None, None)
        )
        report.append((name, status, *metadata))
    return report


def file_line_changes(data_dir):
    def count_lines(content):
        return Counter(
            filter(None, (line.removesuffix(b"\r") for line in content.split(b"\n")))
        )

    landed_files, changes = landed(data_dir), []
    for name, content in read_usable_source_contents(data_dir).items():
        if landed_files.get(name) != content:
            new = count_lines(content)
            old = count_lines(landed_files.get(name, b""))
            change_type = "changed" if name in landed_files else "new"
            changes.append(
                (name, change_type, (new - old).total(), (old - new).total())
            )
    return changes


def file_version_archive(data_dir):
    latest = landed(data_dir) | read_usable_source_contents(data_dir)
    timestamps_by_version = defaultdict(list)
    source_rows = [
        (name, content, timestamp)
        for name, (content, timestamp) in read_source_files(data_dir).items()
    ]
    for name, content, timestamp in (
        read_table_rows(data_dir, "landed_files") + source_rows
    ):
        if content is not None:
            timestamps_by_version[name, content].append(timestamp)
    return [
        (name, md5(content), len(content), min(timestamps), latest[name] == content)
        for (name, content), timestamps in timestamps_by_version.items()
    ]


def file_version_restore(data_dir):
    latest = landed(data_dir) | read_usable_source_contents(data_dir)
    return [(name, md5(content), len(content)) for name, content in latest.items()]


def landed_consistency_report(data_dir):
    staged = stage_count_files(data_dir)
    with duckdb.connect() as connection:
        for source in ("state", "national"):
            rows = [row[2:] for row in staged if row[0] == source]
            connection.register(
                f"{source}_names", create_arrow_table(STATE_NAMES.columns, rows)
            )
        return connection.sql(read_expected_sql(consistency_report)).to_arrow_table()


def files_to_warehouse(data_dir):
    def iter_valid_records(prefix):
        needed = [column for column in REQUIRED_COLUMNS[prefix] if column != "Id"]
        for _, row in parse_valid_records(
            read_usable_source_contents(data_dir), prefix, needed
        ):
            has_valid_year = "Year" not in needed or 1000 <= (row["Year"] or 0) <= 9999
            if has_valid_year and row["Name"] is not None and len(row["Name"]) <= 255:
                yield row

    state_codes = {code for _, code, _ in read_table_rows(data_dir, "state_list")}
    dimension_names = {row["Name"] for row in iter_valid_records("StateNames")}
    facts = [
        (row["Name"], row["Year"], row["Gender"], row["State"], row["Count"])
        for row in iter_valid_records("StateNames")
        if row["State"] in state_codes and row["Gender"] in ("M", "F", "other")
    ]
    keys_with_state_counts = {fact[:3] for fact in facts if fact[-1] is not None}
    national_counts = defaultdict(list)
    for row in iter_valid_records("NationalNames"):
        gender = row["Gender"] if row["Gender"] in ("M", "F") else "other"
        national_counts[row["Name"], row["Year"], gender] += (
            [] if row["Count"] is None else [row["Count"]]
        )
    facts += [
        (*key, "anonymized", sum(counts) if counts else None)
        for key, counts in national_counts.items()
        if key[0] in dimension_names and key not in keys_with_state_counts
    ]
    origin_names = {row["Name"] for row in iter_valid_records("data")}
    return [
        (name, "Jewish" if name in origin_names else "unknown", *rest)
        for name, *rest in facts
    ]


def hidden_births_by_state(data_dir):
    state_codes = {code for _, code, _ in read_table_rows(data_dir, "d_states")}
    reported_births = defaultdict(Counter)
    residuals = Counter()
    reporting_states = defaultdict(set)
    for _, *key, code, births in read_table_rows(data_dir, "state_names"):
        if None not in key and code in state_codes and (births or 0) > 0:
            reported_births[key[1]][code] += births
            residuals[tuple(key)] -= births
            reporting_states[tuple(key)].add(code)
    for _, *key, births in read_table_rows(data_dir, "national_names"):
        if None not in key and (births or 0) > 0:
            residuals[tuple(key)] += births

    allocations = defaultdict(float)
    for _ in range(10):
        previous, allocations = allocations, defaultdict(float)
        for key, residual in (+residuals).items():
            year = key[1]
            missing_states = reported_births[year].keys() - reporting_states[key]
            weights = {
                code: reported_births[year][code] + previous[year, code]
                for code in missing_states
            }
            total_weight = sum(weights.values())
            for code, weight in weights.items():
                allocations[year, code] += residual * weight / total_weight
    return [
        (year, code, births, allocations[year, code])
        for year, births_by_state in reported_births.items()
        for code, births in births_by_state.items()
    ]


def _within_one_edit(shorter, longer):
    i = 0
    while i < len(shorter) and shorter[i] == longer[i]:
        i += 1
    return longer[i + 1 :] == (
        shorter[i + 1 :] if len(shorter) == len(longer) else shorter[i:]
    )


def _build_variant_graph(names):
    """Map each valid name to its spelling variants by comparing every pair."""
    valid_names = {name for name in names if name is not None and len(name) <= 255}
    normalized = sorted(
        ((name.lower(), name) for name in valid_names), key=lambda pair: len(pair[0])
    )
    links = {name: set() for name in valid_names}
    for i, (longer, name) in enumerate(normalized):
        for shorter, candidate in normalized[:i]:
            if len(longer) - len(shorter) <= 1 and _within_one_edit(shorter, longer):
                links[name].add(candidate)
                links[candidate].add(name)
    return links


def _compute_hop_distances(links, start):
    distances, queue = {start: 0}, [start]
    for name in queue:
        for neighbor in links[name] - distances.keys():
            distances[neighbor] = distances[name] + 1
            queue.append(neighbor)
    return distances


def spelling_variant_groups(data_dir):
    national_rows = read_table_rows(data_dir, "national_names")
    links = _build_variant_graph(
        row[1] for row in national_rows + read_table_rows(data_dir, "state_names")
    )
    births = Counter()
    for row in national_rows:
        births[row[1]] += max(row[-1] or 0, 0)
    families = {name: _compute_hop_distances(links, name) for name in links}
    return [
        (name, min(family), len(family), sum(births[member] for member in family))
        for name, family in families.items()
    ]


def name_family_trends(data_dir):
    family_by_name = {
        name: family for name, family, *_ in spelling_variant_groups(data_dir)
    }
    groups = defaultdict(Counter)
    for _, name, year, _, births in read_table_rows(data_dir, "national_names"):
        if name in family_by_name and 1000 <= (year or 0) <= 9999 and (births or 0) > 0:
            groups[family_by_name[name], year][name] += births
    trends = []
    for key, births in groups.items():
        top_name = max(sorted(births), key=births.get)
        trends.append(
            (
                *key,
                births.total(),
                len(births),
                top_name,
                births[top_name] / births.total(),
            )
        )
    return trends


def origin_variant_reach(data_dir):
    dimension_rows = read_table_rows(data_dir, "d_names")
    origin_names = {name for name, _ in read_table_rows(data_dir, "origin_names")}
    links = _build_variant_graph(origin_names | {name for _, name, _ in dimension_rows})
    nearest_matches = []
    for name_id, name, _ in dimension_rows:
        distances = _compute_hop_distances(links, name) if name in links else {}
        if matches := [
            (distance, variant)
            for variant, distance in distances.items()
            if variant in origin_names
        ]:
            nearest_matches.append((name_id, name, *min(matches)))
    return nearest_matches
