"""Sketch-based and iterative queries checked against brute-force answers."""

from collections import Counter, defaultdict

from quayside.operators.components import connected_components, with_component_sizes
from quayside.plans import reports, scans


def test_heavy_keys_against_exact_counts(spark, sf001):
    recs = scans.csv_scan(spark, sf001).select("customer_unique_id").collect()
    counts = Counter(r[0] for r in recs if r[0] is not None)
    n = sum(counts.values())
    got = {r.customer_uid: r.est_count for r in reports.heavy_key_estimate(spark, sf001).collect()}
    for uid, c in counts.items():
        if c >= 0.01 * n:
            assert uid in got
        if c < 0.009 * n:
            assert uid not in got
    for uid, est in got.items():
        assert abs(est - counts[uid]) <= 0.001 * n


def test_distinct_customers_within_tolerance(spark, sf001):
    from pyspark.sql import functions as F
    from quayside.functions.paths import utc_day
    recs = reports._customer_records(spark, sf001)[1]
    exact = {r.day: r.n for r in recs.where(F.col("customer_unique_id").isNotNull())
             .groupBy(utc_day(F.col("modified_at")).alias("day"))
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    got = {r.day: r.est_customers for r in reports.distinct_customers_estimate(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for node, group in pairs:
        find(node)
        by_group[group].append(node)
    for nodes in by_group.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    out = {}
    for members in comps.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_components_small_graph(spark):
    # A chain u1-u2-u3 through accounts, a case variant kept apart, and a loner.
    pairs = [("u3", "a"), ("u2", "a"), ("u2", "b"), ("u1", "b"), ("U1", "c"), ("solo", "d"),
             ("u9", "e"), ("u8", "e"), ("u8", "f"), ("u7", "f"), ("u7", "g"), ("u6", "g")]
    df = spark.createDataFrame(pairs, "node string, group string")
    got = {r.node: (r.component, r.component_size)
           for r in with_component_sizes(connected_components(df)).collect()}
    assert got == _union_find(pairs)


def test_components_query_against_union_find(spark, sf001):
    z, recs = reports._customer_records(spark, sf001, ["customer_unique_id", "customer_id"])
    pairs = [(r[0], r[1]) for r in recs.select("customer_unique_id", "customer_id").collect()
             if r[0] is not None and r[1] is not None]
    pairs += [(r[0], r[1]) for r in z.customer_store.select("customer_uid", "customer_id").collect()
              if r[0] is not None and r[1] is not None]
    got = {r.customer_uid: (r.component, r.component_size)
           for r in reports.customer_id_components(spark, sf001).collect()}
    assert got == _union_find(pairs)


def test_city_variants_against_python(spark, sf001):
    import unicodedata
    cities = [r[0] for r in reports._customer_records(spark, sf001, ["customer_city"])[1]
              .select("customer_city").collect() if r[0] is not None]
    groups = defaultdict(Counter)
    for c in cities:
        groups[unicodedata.normalize("NFC", c).strip().lower()][c] += 1
    expected = {k: (len(v), sum(v.values())) for k, v in groups.items() if len(v) >= 2}
    got = {r.canonical_city: (r.n_spellings, r.n_rows)
           for r in reports.city_spelling_variants(spark, sf001).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    # The smallest id is at one end and the others fall towards the far end.
    chain = [0, *range(1000, 0, -1)]
    df = spark.createDataFrame([(n, link) for i, pair in enumerate(zip(chain, chain[1:])) for n in pair for link in [i]],
                               "node long, group long")
    assert connected_components(df).where("component != 0").count() == 0
    assert connected_components(df).count() == 1001
