"""Last-write-wins collapse and upserts, checked against a dict model."""

import random

from pyspark.sql import functions as F

from quayside.operators.merge import latest_per_key, latest_supplied_per_key, upsert

SCHEMA = "k string, z string, fname string, city string, modified_at int, file_id int, line_no int"


def test_upsert_cases(spark):
    # Stored rows and a batch with city but no fname, as in the design notes.
    stored = spark.createDataFrame([("u1", "00100", "Ana", "oslo"), ("u2", "00200", "Bo", "rome"),
                                    ("u3", "00300", "Cy", "lima")], "k string, z string, fname string, city string")
    batch_rows = [("u1", "00100", None, "bern", 1, 1, 1), ("u1", "00100", None, "kyiv", 1, 1, 2),
                  ("u2", "00200", None, None, 1, 1, 3), ("u3", "00999", None, "doha", 1, 1, 4),
                  ("u4", "00400", None, "riga", 1, 1, 5)]
    batch = (spark.createDataFrame(batch_rows, SCHEMA)
             .withColumn("_has_fname", F.lit(False)).withColumn("_has_city", F.lit(True)))
    winners = latest_per_key(batch, ["k", "z"], ["fname", "city", "_has_fname", "_has_city"])
    out = upsert(stored, winners, ["k", "z"], ["fname", "city"], {"fname": "_has_fname", "city": "_has_city"})
    got = {(r.k, r.z): (r.fname, r.city) for r in out.collect()}
    assert got == {("u1", "00100"): ("Ana", "kyiv"), ("u2", "00200"): ("Bo", None),
                   ("u3", "00300"): ("Cy", "lima"), ("u3", "00999"): (None, "doha"),
                   ("u4", "00400"): (None, "riga")}
    again = upsert(out, winners, ["k", "z"], ["fname", "city"], {"fname": "_has_fname", "city": "_has_city"})
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_latest_matches_model_and_partitioning(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        k = rnd.choice(["hot"] * 5 + [f"k{j}" for j in range(20)])
        rows.append((k, "z", rnd.choice([None, "a", "b"]), rnd.choice([None, "x"]),
                     rnd.randint(0, 3), rnd.randint(0, 3), i))
    model = {}
    for r in sorted(rows, key=lambda r: (r[4], r[5], r[6])):
        model[(r[0], r[1])] = (r[2], r[3])
    for parts in (1, 7):
        df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        got = {(r.k, r.z): (r.fname, r.city)
               for r in latest_per_key(df, ["k", "z"], ["fname", "city"]).collect()}
        assert got == model


def test_latest_supplied_per_column(spark):
    rows = [("u", "z", "old", "c1", 1, 1, 1, True, True),
            ("u", "z", None, "c2", 2, 1, 1, False, True),
            ("u", "z", "new", None, 0, 1, 1, True, False)]
    df = spark.createDataFrame(rows, SCHEMA + ", hf boolean, hc boolean")
    got = latest_supplied_per_key(df, ["k", "z"], ["fname", "city"], {"fname": "hf", "city": "hc"}).first()
    assert (got.fname, got.city, got._has_fname, got._has_city) == ("old", "c2", True, True)
