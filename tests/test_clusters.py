from pricelake.operators.stats import correlation_clusters


def test_clusters_are_connected_components(spark):
    # Made-up correlations: A-B-C chained by strong links, D-E strong but too few shared
    # points, F linked to A only weakly, G alone.
    links = {("A", "B"): (50, 0.95), ("B", "C"): (50, 0.92), ("D", "E"): (5, 0.99), ("A", "F"): (50, 0.4)}
    names = "ABCDEFG"
    rows = []
    for a in names:
        for b in names:
            n, c = links.get((a, b)) or links.get((b, a)) or ((50, 1.0) if a == b else (0, None))
            rows.append((a, b, n, c))
    corr = spark.createDataFrame(rows, "commodity_a string, commodity_b string, n_shared long, corr double")
    got = {r.commodity_name: (r.cluster, r.cluster_size) for r in correlation_clusters(corr).collect()}

    # Brute force: repeatedly merge groups joined by a qualifying link.
    groups = {x: {x} for x in names}
    for (a, b), (n, c) in links.items():
        if n >= 10 and c is not None and c >= 0.9:
            merged = groups[a] | groups[b]
            for x in merged:
                groups[x] = merged
    expect = {x: (min(g), len(g)) for x, g in groups.items()}
    assert got == expect


def test_a_long_chain_is_one_cluster(spark):
    names = [f"N{i:03d}" for i in range(200)]
    rows = [(a, b, 20, 0.95) for x, y in zip(names, names[1:]) for a, b in ((x, y), (y, x))]
    got = correlation_clusters(spark.createDataFrame(rows, "commodity_a string, commodity_b string, n_shared long, corr double"))
    assert {(r.cluster, r.cluster_size) for r in got.collect()} == {("N000", 200)}


def test_correlations_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(a, b, 20, 0.95) for a in "ABC" for b in "ABC"]
    corr = spark.createDataFrame(rows, "commodity_a string, commodity_b string, n_shared long, corr double")
    assert correlation_clusters(corr.mapInPandas(counted, corr.schema)).count() == 3
    assert seen.value == len(rows)
