"""Lines under changing headers, on small files that the test writes."""

import os

from farelake.sources.store import new_work_dir
from farelake.streaming.lines import ingest_lines, split_lines


def write(folder, name, text):
    path = os.path.join(folder, "landing", "rides", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_columns_join_by_name_and_bad_lines_are_kept_apart(spark, tmp_path):
    """Made-up files; the second run brings a column, in front of the others."""
    work, landing = new_work_dir(spark, "lines"), f"{tmp_path}/landing"
    write(tmp_path, "dt=2024-01-01/a.csv", "ride_id,note,last_updated_timestamp\n1,\"a, \"\"b\"\"\",2024-01-01 00:00:00\n1,x\n,,\n2,\"open,2024-01-01 00:00:00\n")
    write(tmp_path, "dt=2024-01-01/only_header.csv", "ride_id,last_updated_timestamp\n")
    bronze, rejects = ingest_lines(spark, landing, work, "rides")
    assert bronze.columns == ["ride_id", "note", "last_updated_timestamp", "source_file"]
    assert bronze.count() == 2 and rejects.count() == 2

    write(tmp_path, "dt=2024-01-02/b.csv", "tip_amount,ride_id,last_updated_timestamp\n-1.50,3,\n1.,4,\n2,9223372036854775808,\n2,5,2024-02-30 00:00:00\n2,6,2024-02-29 24:00:00\n٣,7,\n")
    for _ in range(2):  # nothing new lands before the second time
        bronze, rejects = ingest_lines(spark, landing, work, "rides")
    rows = sorted((r["ride_id"] or 0, r["note"], r["tip_amount"], r["source_file"]) for r in bronze.collect())
    assert bronze.columns == ["ride_id", "note", "tip_amount", "last_updated_timestamp", "source_file"]
    first, second = "landing/rides/dt=2024-01-01/a.csv", "landing/rides/dt=2024-01-02/b.csv"
    assert rows == [(0, None, None, first), (1, 'a, "b"', None, first), (3, None, -1.5, second)]
    bad = sorted((r["line"], r["bad_column"]) for r in rejects.collect() if r["source_file"] == second)
    assert bad == [
        ("1.,4,", "tip_amount"), ("2,5,2024-02-30 00:00:00", "last_updated_timestamp"), ("2,6,2024-02-29 24:00:00", "last_updated_timestamp"),
        ("2,9223372036854775808,", "ride_id"), ("٣,7,", "tip_amount"),
    ]


def test_lines_are_split_once_to_find_malformed_ones(spark):
    """Made-up lines, with a missing, a surplus and an empty field, and quotes in wrong places."""
    texts = ["ride_id,note", "1,", ",", "1", "", "1,a,", '"1","a, b"', '1,a"b', "x,a", '"x",']
    rows = spark.createDataFrame([("f", i, "s", text) for i, text in enumerate(texts)], "file string, place long, source_file string, line string")
    lines = split_lines(rows)
    found = {r["line"]: (r["malformed"], r["bad_column"]) for r in lines.collect()}
    broken = {text: (True, None) for text in ("1", "", "1,a,", '1,a"b')}
    assert found == broken | {text: (False, None) for text in ("1,", ",", '"1","a, b"')} | {text: (True, "ride_id") for text in ("x,a", '"x",')}
    plan = lines.where("not malformed").select("source_file")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and "Aggregate" not in plan
