"""Sketch accuracy against exact answers, and components against a union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.operators.clusters import component_labels, component_sizes
from ledgerline.operators.sketches import approx_distinct
from ledgerline.plans import monitor_jobs as J


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, tax in edges:
        a, b = find(("c", code)), find(("t", tax))
        if a != b:
            parent[a] = b
    groups = {}
    for code, _ in edges:
        groups.setdefault(find(("c", code)), set()).add(code)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_components_on_a_long_chain_and_a_star(spark):
    # Made-up graph: a 40-link chain of codes through tax ids, a star around one tax id, a lone pair.
    chain = [(i, 1000 + i) for i in range(40)] + [(i + 1, 1000 + i) for i in range(40)]
    star = [(500 + i, 2000) for i in range(25)]
    lone = [(900, 3000)]
    edges = chain + star + lone + chain[:5]
    df = spark.createDataFrame(edges, "code bigint, tax bigint")
    got = {r["merchant"]: (r["cluster"], r["cluster_size"]) for r in component_sizes(component_labels(df)).collect()}
    assert got == _union_find(edges)


def test_clusters_on_sample_match_union_find(spark, sf_dir):
    from ledgerline.functions.keys import numeric_key
    from ledgerline.sources.tables import read_fact, read_segments

    def links(df):
        return df.select(numeric_key("merchant_code"), numeric_key("tax_id")).dropna().collect()

    edges = [tuple(r) for r in links(read_fact(spark, sf_dir)) + links(read_segments(spark, sf_dir))]
    got = {r["merchant"]: (r["cluster"], r["cluster_size"]) for r in J.merchant_company_clusters(spark, sf_dir).collect()}
    assert got == _union_find(edges)


def test_hll_is_exact_for_small_groups_and_close_for_large(spark):
    df = spark.range(0, 120000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 3 == 0, F.col("id") % 97)
                                        .otherwise(F.col("id")).alias("v"))
    got = {r["g"]: r["distinct_values"] for r in approx_distinct(df, ["g"], "v").collect()}
    assert got[0] == 97
    assert abs(got[1] - 40000) <= 0.05 * 40000 and abs(got[2] - 40000) <= 0.05 * 40000


def test_quantiles_are_population_values_within_rank_error(spark, sf_dir):
    from ledgerline.functions.keys import numeric_key
    from ledgerline.sources.tables import read_fact
    fact = read_fact(spark, sf_dir)
    pop = {}
    totals = (fact.select("period", numeric_key("merchant_code").alias("m"), "volume").where("m IS NOT NULL")
              .groupBy("period", "m").agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("v")).collect())
    for r in totals:
        pop.setdefault(r["period"], []).append(float(r["v"]))
    for r in J.approx_merchant_volume_quantiles(spark, sf_dir).collect():
        values = sorted(pop[r["period"]])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9
