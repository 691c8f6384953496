"""Tests for WARC fixity checks, using deliberately corrupted archives."""

import gzip
import random
from datetime import UTC, datetime

import pytest

from keepset.llm.fixity import (
    audit_replicas,
    locate_damage,
    merkle_trees,
    read_replicas,
)
from keepset.llm.warc import iter_extents, read_archives, read_records, write_archives
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows
from tests.support import make_df, collect_sorted_tuples

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def make_record(index, filler=b"x"):
    header = (
        b"WARC/1.0\r\nWARC-Target-URI: <u%03d>\r\nContent-Length: 30000\r\n\r\n" % index
    )
    return header + filler * 30_000 + b"\r\n\r\n"


RECORD_SIZE = len(make_record(0))
RECORDS = [make_record(index) for index in range(100)]
INTACT_ARCHIVE = b"".join(RECORDS)


def replace_record(index, replacement):
    return b"".join([*RECORDS[:index], replacement, *RECORDS[index + 1 :]])


def make_archives_df(spark, rows):
    return make_df(
        spark, rows, "replica string, archive string, content binary, level int"
    )


def test_pages_round_trip_and_archives_are_deterministic(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "<p>long</p>" * 100_000,
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    rows = [(i, f"http://example.org/{i}", html, 0) for i, html in enumerate(htmls)]
    rows += [(None, None, "twice", 0)] * 2 + [(1, "a b\r\n", "", 0)]
    pages = make_df(spark, rows, "page_id bigint, url string, html string, member int")
    replica_dirs = {name: str(tmp_path / name) for name in ("a", "b c")}
    for n_partitions, replica_dir in enumerate(replica_dirs.values(), 1):
        manifest_df = write_archives(
            pages.repartition(n_partitions),
            replica_dir,
            CAPTURED_AT,
            pages_per_archive=5,
        )
    assert sum(row.n_records for row in manifest_df.collect()) == len(rows)

    records_df = read_records(read_archives(spark, replica_dirs["a"])).select(
        "url", "block"
    )
    expected = [(url, (html or "").encode()) for _, url, html, _ in rows[:-1]]
    assert collect_sorted_tuples(records_df) == sort_rows(
        [*expected, ("a%20b%0D%0A", b"")]
    )
    assert {gzip.decompress(f.read_bytes())[:8] for f in tmp_path.glob("a/*")} == {
        b"WARC/1.1"
    }
    assert (
        audit_replicas(read_replicas(spark, replica_dirs), list(replica_dirs)).count()
        == 0
    )

    with pytest.raises(ValueError, match="exists"):
        write_archives(pages, replica_dirs["a"], CAPTURED_AT)
    assert (
        write_archives(pages.limit(0), str(tmp_path / "none"), CAPTURED_AT).count() == 0
    )
    assert (
        audit_replicas(
            read_replicas(spark, {"a": str(tmp_path / "none")}), ["a"]
        ).count()
        == 0
    )


def test_corrupt_byte_affects_only_its_gzip_member():
    members = [gzip.compress(record, mtime=0) for record in RECORDS[:10]]
    rng = random.Random(0)
    for _ in range(50):
        content = bytearray(b"".join(members))
        index = rng.randrange(10)
        offset = sum(map(len, members[:index]))
        content[offset + rng.choice([0, 12, 40, len(members[index]) - 5])] ^= 0xFF
        extents = list(iter_extents(bytes(content)))
        assert [extent.length for extent in extents] == [
            len(member) for member in members
        ]
        assert [extent.offset for extent in extents if extent.block is None] == [offset]


def test_audit_locates_each_corruption_type(spark, both_plans):
    corrupted = replace_record(5, b"?" + RECORDS[5][1:])
    contents = {
        "intact": (INTACT_ARCHIVE, INTACT_ARCHIVE, INTACT_ARCHIVE),
        "altered": (
            replace_record(80, make_record(80, b"y")),
            INTACT_ARCHIVE,
            INTACT_ARCHIVE,
        ),
        "cut": (
            INTACT_ARCHIVE,
            INTACT_ARCHIVE,
            INTACT_ARCHIVE[: 98 * RECORD_SIZE + 10],
        ),
        "longer": (INTACT_ARCHIVE, INTACT_ARCHIVE + make_record(100), INTACT_ARCHIVE),
        "rotten": (corrupted, corrupted, corrupted),
        "tied": (make_record(0), make_record(0, b"y"), None),
        None: (INTACT_ARCHIVE, b"", b""),
    }
    rows = [
        (r, name, content, 0)
        for name in contents
        for r, content in zip("abc", contents[name])
    ]
    report_df = audit_replicas(
        make_archives_df(spark, rows + rows[3:4] * 2), ["a", "b", "c"]
    )
    assert collect_sorted_tuples(report_df) == sort_rows(
        [
            ("altered", 80 * RECORD_SIZE, RECORD_SIZE, "a", "altered", "u080", "b"),
            ("cut", 98 * RECORD_SIZE, 10, "c", "unreadable", "u098", "a"),
            ("cut", 99 * RECORD_SIZE, RECORD_SIZE, "c", "missing", "u099", "a"),
            (
                "longer",
                100 * RECORD_SIZE,
                RECORD_SIZE,
                "b",
                "unconfirmed",
                "u100",
                None,
            ),
            *(
                (
                    "rotten",
                    5 * RECORD_SIZE,
                    RECORD_SIZE,
                    replica,
                    "unreadable",
                    None,
                    None,
                )
                for replica in "abc"
            ),
            *(
                ("tied", 0, RECORD_SIZE, replica, "disputed", "u000", None)
                for replica in "ab"
            ),
            ("tied", 0, RECORD_SIZE, "c", "missing", "u000", None),
        ]
    )


def test_matching_merkle_subtrees_are_skipped(spark):
    rows = [
        ("a", "x", INTACT_ARCHIVE, 0),
        ("b", "x", replace_record(80, make_record(80, b"y")), 0),
    ]
    trees = merkle_trees(make_archives_df(spark, rows))
    trees_missing_leaf = trees.filter("NOT (replica = 'b' AND level = 0 AND node = 0)")
    findings = locate_damage(trees_missing_leaf, ["a", "b"]).collect()
    assert {row.offset for row in findings} == {80 * RECORD_SIZE}
