"""Entry points over raw inputs: folders of files and CSV exports."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tests.brute import file_lines, space_words
from wordloom.plans import words as W
from wordloom.sources.files import read_file_folder, read_table


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_folder_word_count_matches_brute_force(spark, tmp_path):
    # Made-up files for the test: CRLF, tabs, invalid bytes, blank and odd names.
    files = {
        "a.txt": b"Red fox red fox \r\n  red fox,\r\n\r\n \n",
        "sub/b b+c%\xc3\xa9.txt": "café Café\tbar \n\nend".encode(),
        "sub/late/c.txt": b"ab\xffc \xe2\x82 x\n",
        "blank.txt": b"   \n\t\n",
        "empty.txt": b"",
    }
    folder = str(tmp_path / "in")
    for name, data in files.items():
        _write(folder, name, data)
    want = Counter()
    for data in files.values():
        for line in file_lines(data):
            want.update(space_words(line))
    got = {r.word: r["count"] for r in W.count_folder_words(spark, folder).collect()}
    assert got == dict(want)
    names = {r.path.rsplit("/", 1)[-1] for r in read_file_folder(spark, folder).collect()}
    # Names come back literally, not percent-encoded.  How non-ASCII letters in
    # names decode depends on the JVM's file-name encoding.
    assert {"a.txt", "blank.txt", "c.txt", "empty.txt"} <= names and len(names) == len(files)
    assert any(n.startswith("b b+c%") for n in names)


def test_empty_files_below_a_folder(spark, tmp_path):
    folder = str(tmp_path / "in")
    assert read_file_folder(spark, str(tmp_path)).count() == 0
    for name, data in {"full.txt": b"x", "no thing+%20.txt": b"", "sub dir/none,": b"", "_skipped": b"", "sub dir/.skipped": b""}.items():
        _write(folder, name, data)
    rows = read_file_folder(spark, folder).where("length = 0").collect()
    assert {r.path.split("/in/")[1] for r in rows} == {"no thing+%20.txt", "sub dir/none,"}
    assert all(bytes(r.content) == b"" and r.modified_at for r in rows)


def test_large_file_is_read_in_several_tasks(spark, tmp_path):
    from wordloom.sources.files import read_lines

    (tmp_path / "large.txt").write_text("one two\n" * 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        tasks = read_lines(spark, str(tmp_path)).select(F.spark_partition_id()).distinct().count()
        got = {r.word: r["count"] for r in W.count_folder_words(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 4 and got == {"one": 200_000, "two": 200_000}


def test_read_lines_matches_line_rules(spark, tmp_path):
    from collections import Counter

    from wordloom.sources.files import read_lines

    # Made-up file contents for the test: CRLF, CR, blank lines, invalid bytes.
    files = {"a.txt": b"one\r\ntwo\rthree\n\nfour ", "b.txt": b"x\xffy\n", "c.txt": b"\n"}
    folder = str(tmp_path / "lines")
    for name, data in files.items():
        _write(folder, name, data)
    want = Counter(line for data in files.values() for line in file_lines(data))
    got = Counter(r.value for r in read_lines(spark, folder).collect())
    assert got == want
