import random

from tessera.llm.fixity import audit

COLUMNS = "file string, offset long, content binary, doc_id long"


def test_damaged_records_are_located(spark):
    """The damage is made up for the test."""
    draw = random.Random(4)
    records, offset = [], 0
    for number in range(600):
        content = draw.randbytes(draw.randrange(10, 300))
        records.append((f"f{number % 3}", offset, content, number))
        offset += len(content)
    records += [(None, None, None, 1), ("f0", None, b"", 2), ("long", 10**9, b"x", 3), ("f1", 5, b"twice", 4), ("f1", 5, b"twice", 4)]
    other = list(records)
    other[30] = (*other[30][:2], other[30][2] + b"!", 30)
    other[31] = (*other[31][:2], None, 31)
    other[600] = (None, None, b"", 1)
    lost = other.pop(100)
    left, right = spark.createDataFrame(records, COLUMNS), spark.createDataFrame(other[::-1], COLUMNS)
    for ranges, fan in ((1 << 10, 4), (1 << 20, 16)):
        rows = audit(left, right, ranges, fan).collect()
        found = {(r["file"], r["offset"]): r["status"] for r in rows if r["offset"] is not None}
        assert found == {records[30][:2]: "changed", records[31][:2]: "changed", ("", -1): "changed", lost[:2]: "only_left"}
        assert {r["file"]: r["status"] for r in rows if r["offset"] is None} == {"f0": "differs", "f1": "differs", "f2": "same", "long": "same", "": "differs"}


def test_empty_replicas(spark):
    one, none = (spark.createDataFrame(rows, COLUMNS) for rows in ([("a", 0, b"x", 1)], []))
    assert audit(none, none).count() == 0
    assert [r["status"] for r in audit(one, none).orderBy("offset").collect()] == ["differs", "only_left"]
