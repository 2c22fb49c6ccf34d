"""Readable sizes, path pieces and folder catalogs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tests.plans import physical_plan
from tillroll.functions.sizes import human_bytes, path_name, path_parent
from tillroll.operators import catalog

SIZES = [
    (0, "0.0 bytes"), (1023, "1023.0 bytes"), (1024, "1.0 KB"), (1280, "1.2 KB"),
    (1048575, "1024.0 KB"), (1048576, "1.0 MB"), (1073741824, "1.0 GB"),
    (1099511627776, "1.0 TB"), (1125899906842623, "1024.0 TB"), (1125899906842624, None),
    (-5, "-5.0 bytes"), (None, None), (1536, "1.5 KB"),
    (9223372036854775807, None), (-9223372036854775808, "-9223372036854775808.0 bytes"),
]


def expected_size(size: int) -> str | None:
    """The unit goes by the whole number of bytes; one decimal, exact halves to even."""
    power = next((k for k in range(5) if size < 1024 ** (k + 1)), None)
    if power is None:
        return None
    number = (Decimal(size) / 1024 ** power).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
    return f"{number} {('bytes', 'KB', 'MB', 'GB', 'TB')[power]}"


@pytest.mark.parametrize("size,text", SIZES)
def test_human_bytes_examples(spark, size, text):
    df = spark.createDataFrame([(size,)], "n bigint")
    assert df.select(human_bytes("n")).first()[0] == text


def test_human_bytes_matches_exact_division(spark):
    rng = random.Random(7)
    sizes = [rng.randrange(0, 1024 ** (k + 1)) for k in range(5) for _ in range(400)]
    sizes += [1024 ** k * m // 20 for k in range(1, 5) for m in range(20, 20 * 1024, 37)]
    df = spark.createDataFrame([(s,) for s in sizes], "n bigint")
    got = {r[0]: r[1] for r in df.select("n", human_bytes("n")).collect()}
    assert all(got[s] == expected_size(s) for s in sizes)


@pytest.mark.parametrize("path,parent,name", [
    ("/mnt/retail/a.csv", "/mnt/retail", "a.csv"),
    ("C:\\retail\\exports\\b c (1).csv", "C:\\retail\\exports", "b c (1).csv"),
    ("C:\\retail/mixed\\売上.csv", "C:\\retail/mixed", "売上.csv"),
    ("plain.txt", None, "plain.txt"),
    ("/mnt/retail/", "/mnt/retail", ""),
    ("/top", "", "top"),
])
def test_path_pieces(spark, path, parent, name):
    df = spark.createDataFrame([(path,)], "p string")
    assert tuple(df.select(path_parent("p"), path_name("p")).first()) == (parent, name)


# A made-up export tree mixing POSIX and Windows paths, hidden, marker and empty files,
# a key=value folder, and a corrupt size.
LISTING = [
    ("/mnt/x", "dir", None),
    ("/mnt/x/a.csv", "file", 100),
    ("/mnt/x/.lock", "file", 5),
    ("/mnt/x/_SUCCESS_1", "file", 0),
    ("/mnt/x/sub", "dir", None),
    ("/mnt/x/sub/n.csv", "file", 1280),
    ("/mnt/x/year=2011", "dir", None),
    ("/mnt/x/year=2011/deep", "dir", None),
    ("C:\\r\\top", "dir", None),
    ("C:\\r\\top\\big.bin", "file", 1125899906842624),
    ("C:\\r\\top\\Sub", "dir", None),
]


@pytest.fixture
def listing(spark):
    return spark.createDataFrame(LISTING, "entry_path string, entry_kind string, size_bytes bigint")


def test_file_catalog_under_root(listing):
    rows = {r["name"]: (r["size_bytes"], r["size_text"]) for r in catalog.file_catalog(listing, "/mnt/x").collect()}
    assert rows == {"a.csv": (100, "100.0 bytes"), ".lock": (5, "5.0 bytes"), "_SUCCESS_1": (0, "0.0 bytes")}


def test_file_catalog_everywhere(listing):
    assert catalog.file_catalog(listing).count() == 5


def test_directory_catalog(listing):
    under_root = {r["name"] for r in catalog.directory_catalog(listing, "/mnt/x").collect()}
    assert under_root == {"sub", "year=2011"}
    nested = {(r["parent_name"], r["name"]) for r in catalog.directory_catalog(listing).collect()}
    assert nested == {("x", "sub"), ("x", "year=2011"), ("year=2011", "deep"), ("top", "Sub")}


def test_folder_browser_defaults_to_top_folders(listing):
    rows = catalog.folder_browser(listing).collect()
    assert {r["root_path"] for r in rows} == {"/mnt/x", "C:\\r\\top"}
    by_name = {r["name"]: r for r in rows}
    assert by_name["sub"]["kind"] == "dir" and by_name["sub"]["size_bytes"] is None
    assert by_name["big.bin"]["size_text"] is None
    assert "n.csv" not in by_name and "deep" not in by_name
    assert by_name["a.csv"]["root_name"] == "x"


@pytest.mark.parametrize("root", ["/mnt/retail/landing/site001", "C:\\retail\\exports\\site001",
                                  "C:\\retail\\exports\\site001\\archive", "/nowhere"])
def test_root_views_equal_filtered_full_views(spark, sf_dir, root):
    from pyspark.sql import functions as F

    from tillroll.sources.tables import read_table

    listing = read_table(spark, sf_dir, "file_listing")
    by_parent = F.col("parent_path") == root
    pairs = [(catalog.file_catalog(listing, root), catalog.file_catalog(listing).where(by_parent)),
             (catalog.directory_catalog(listing, root),
              catalog.with_path_parts(listing.where(F.col("entry_kind") == "dir")).where(by_parent)
              .select("parent_path", catalog.path_name("parent_path").alias("parent_name"), "name", "entry_path"))]
    for rooted, filtered in pairs:
        assert sorted(map(tuple, rooted.collect())) == sorted(map(tuple, filtered.collect()))


def test_root_prefix_reaches_the_scan(spark, sf_dir):
    from tillroll.sources.tables import read_table

    df = catalog.file_catalog(read_table(spark, sf_dir, "file_listing"), "/mnt/retail/landing/site001")
    plan = physical_plan(df)
    pushed = plan[plan.index("PushedFilters"):]
    assert "StringStartsWith(entry_p" in pushed.split("ReadSchema")[0]
