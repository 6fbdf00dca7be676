"""Readers of encoded text and vector archives, and writers, on files that the tests make."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import zipfile

from eventfold.sources import archives, sinks, text

HEADINGS = {"编号": "id", "名称": "name", "日期": "day", "数值": "value"}
TYPES = {"id": "bigint", "day": "date", "value": "double"}


def test_gbk_text_with_quotes_and_commas(spark, tmp_path):
    rows = [
        ["1", "城东,一号", "7/10/2025", "1.5"], ["2", '说"好",走', "31/9/2025", "x"], ["3", "", "", ""],
        ["4", "丂俓軋", "01/02/2025", "-3"], ["4", "丂俓軋", "01/02/2025", "-3"]]
    for part, lines in enumerate((rows[:2], rows[2:], [])):
        out = io.StringIO()
        csv.writer(out).writerows([["别的", *HEADINGS], *(["q"] + r for r in lines)])
        (tmp_path / f"part-{part}.csv").write_bytes(out.getvalue().encode("gbk"))
    found = text.read_encoded(spark, str(tmp_path), HEADINGS, TYPES)
    assert dict(found.dtypes) == {"id": "bigint", "name": "string", "day": "date", "value": "double"}
    same = (4, "丂俓軋", dt.date(2025, 2, 1), -3.0)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "城东,一号", dt.date(2025, 10, 7), 1.5), (2, '说"好",走', None, None), (3, None, None, None), same, same]
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "empty.csv").write_bytes(b"")
    assert text.read_encoded(spark, str(tmp_path / "none"), HEADINGS, TYPES).count() == 0


def test_vectors_from_several_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MEMBERS_AT_ONCE", 3)
    vectors = {i: [i + 0.1, math.pi * i, 1e-300] for i in range(20)}
    for part in range(3):
        with zipfile.ZipFile(tmp_path / f"{part}.zip", "w") as archive:
            for i, vector in vectors.items():
                if i % 3 == part:
                    archive.writestr(f"{i}.txt", ", ".join(map(repr, vector)) + "\n")
            archive.writestr("notes.md", "not a vector")
    with zipfile.ZipFile(tmp_path / "odd.zip", "w") as archive:
        archive.writestr("100.txt", "1.5,x,")
        archive.writestr("101.txt", "\n")
        archive.writestr("a name.txt", "1")
    found = archives.read_vector_archives(spark, str(tmp_path))
    expected = {**{str(i): v for i, v in vectors.items()}, "100": [1.5, None, None], "101": [], "a name": [1.0]}
    assert {r.name: r.vector for r in found.collect()} == expected
    index = spark.createDataFrame([(1, "star"), (2, None), (500, "qso")], "id long, class string")
    matched = archives.match_to_index(found, index, "id").collect()
    assert {(r.id, r["class"], tuple(r.vector)) for r in matched} == {(1, "star", tuple(vectors[1])), (2, None, tuple(vectors[2]))}


def test_delimited_predictions_read_back(spark):
    rows = [(1, "a", 0.123456789), (2, "b,c", 1234.5), (3, None, 2.0)]
    path = sinks.write_delimited(spark.createDataFrame(rows, "id int, name string, score double"), "written", decimals=4, order=["id"])
    back = spark.read.csv(path, schema="id int, name string, score double")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", 0.1235), (2, "b,c", 1234.5), (3, None, 2.0)]
