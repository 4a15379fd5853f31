"""One JSON array read by many tasks; the records, among them corrupted-looking texts, are made up for the test."""

import json

import pytest

from mixgrid.plans.catalog import import_json_catalog
from mixgrid.sources.json_array import read_json_array
from mixgrid.sources.tables import CATALOG_FIELDS

TEXTS = ["plain", "", None, '"}', "{[\\", 'a "quoted" } and { more', "line\nbreak\r\n\t", "\\\"}}]],{", "é中🙂 ", "]" * 50, "x" * 3000, " , ["]


def made_up_records(n: int) -> list[dict]:
    records = []
    for i in range(n):
        lists = [None, [], [{"id": TEXTS[i % 12], "title": TEXTS[i % 7]}, {"id": None, "title": "t"}, {"id": "a", "title": None}]]
        values = [f"m{i}", TEXTS[i % 12], TEXTS[(i + 1) % 12], None, "", i % 5 or None, -i, TEXTS[(i + 3) % 12], "null", lists[i % 3],
                  [None, [], [{"key": TEXTS[(i + 5) % 12]}]][i % 3]]
        records.append(dict(zip(CATALOG_FIELDS, values)))
    return records


@pytest.fixture()
def small_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "700")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("layout", [{}, {"indent": 3}, {"separators": (",", ":"), "ensure_ascii": False}])
def test_same_records_from_any_layout(spark, small_splits, tmp_path, layout):
    records = made_up_records(80)
    renamed = [{f"{i}_{len(r)}_{j}": v for j, v in enumerate(r.values())} for i, r in enumerate(records)]
    path = tmp_path / "catalog.json"
    path.write_text(json.dumps(renamed, **layout), encoding="utf-8")
    rows = import_json_catalog(spark, str(path)).orderBy("pos").collect()
    assert spark.read.option("lineSep", "}").text(str(path)).rdd.getNumPartitions() > 10
    assert [r.pos for r in rows] == list(range(80))
    for row, record in zip(rows, records):
        assert row.asDict(recursive=True) == {"pos": row.pos, **record}


@pytest.mark.parametrize("text", ["[]", " [ \n ] \n", ""])
def test_no_objects(spark, tmp_path, text):
    (tmp_path / "none.json").write_text(text)
    assert read_json_array(spark, str(tmp_path / "none.json")).count() == 0


def test_a_string_longer_than_many_blocks(spark, small_splits, tmp_path):
    texts = ["{" + "}" * 9000 + "]", "b", '"' * 5000]
    (tmp_path / "long.json").write_text(json.dumps([{"t": t} for t in texts]))
    found = read_json_array(spark, str(tmp_path / "long.json")).orderBy("pos").collect()
    assert [json.loads(r.text)["t"] for r in found] == texts
