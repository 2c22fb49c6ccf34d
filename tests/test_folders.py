"""Catalogs over a real folder tree the test builds."""

from __future__ import annotations

from tillroll.operators import catalog
from tillroll.sources.folders import listing_from_folder


def _tree(tmp_path):
    root = tmp_path / "exports"
    (root / "sub" / "deep").mkdir(parents=True)
    (root / "year=2011").mkdir()
    (root / "a.csv").write_bytes(b"x" * 1280)
    (root / "c d.csv").write_bytes(b"y" * 10)
    (root / "_SUCCESS").write_bytes(b"")
    (root / ".hidden").write_bytes(b"z")
    (root / "sub" / "n.csv").write_bytes(b"1,2\n")
    (root / "sub" / "deep" / "m.csv").write_bytes(b"3\n")
    (root / "year=2011" / "p.csv").write_bytes(b"4\n")
    return str(root)


def test_listing_has_files_and_their_folders(spark, tmp_path):
    root = _tree(tmp_path)
    rows = {r["entry_path"]: (r["entry_kind"], r["size_bytes"]) for r in listing_from_folder(spark, root).collect()}
    assert rows == {
        root: ("dir", None), f"{root}/sub": ("dir", None), f"{root}/sub/deep": ("dir", None),
        f"{root}/year=2011": ("dir", None),
        f"{root}/a.csv": ("file", 1280), f"{root}/c d.csv": ("file", 10), f"{root}/sub/n.csv": ("file", 4),
        f"{root}/sub/deep/m.csv": ("file", 2), f"{root}/year=2011/p.csv": ("file", 2)}


def test_catalogs_browse_the_tree(spark, tmp_path):
    root = _tree(tmp_path)
    listing = listing_from_folder(spark, root)
    files = {r["name"]: r["size_text"] for r in catalog.file_catalog(listing, root).collect()}
    assert files == {"a.csv": "1.2 KB", "c d.csv": "10.0 bytes"}
    folders = {r["name"] for r in catalog.directory_catalog(listing, root).collect()}
    assert folders == {"sub", "year=2011"}
    view = {(r["root_name"], r["kind"], r["name"]) for r in catalog.folder_browser(listing).collect()}
    assert view == {("exports", "file", "a.csv"), ("exports", "file", "c d.csv"),
                    ("exports", "dir", "sub"), ("exports", "dir", "year=2011")}


def test_root_given_as_uri(spark, tmp_path):
    root = _tree(tmp_path)
    uri = "file://" + root
    listing = listing_from_folder(spark, uri)
    files = {r["name"] for r in catalog.file_catalog(listing, uri).collect()}
    assert files == {"a.csv", "c d.csv"}
