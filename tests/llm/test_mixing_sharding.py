from pyspark.sql import functions as F
from quoteloom.llm import mixing, sharding


def test_targets_are_met_and_no_source_passes_twice(documents, prose):
    rows = [(i, prose(i, 5 + i % 30), "abc"[i % 3] if i % 7 else None) for i in range(200)] + [(900, None), (901, " \n")]
    docs = documents(*rows)
    plan = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = sum(r["size"] for r in plan)
    by_source = {}
    for r in plan:
        s = by_source.setdefault(r["source"], [0, r["target"], r["source_size"]])
        s[0] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
        times = [u["position"] for u in r["uses"]]
        assert times == sorted(times) and all(0 <= t <= 1 for t in times)
    assert abs(sum(t for _, t, _ in by_source.values()) - 1.5 * total) < 1e-6
    for taken, target, size in by_source.values():
        assert abs(taken - target) <= 0.5 and target <= 2 * size + 1e-9
    order = mixing.training_order(docs, mixing.mix(docs))
    assert order.columns == docs.columns and order.count() == sum(len(r["uses"]) for r in plan)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_time_of_share_inverts_the_schedule(spark):
    rows = spark.range(11).select((F.col("id") / 10).alias("u"))
    rising = F.array(F.lit(0.5), F.lit(1.0), F.lit(1.5))
    for r in rows.select("u", mixing.time_of_share(rising, F.col("u")).alias("t")).collect():
        assert abs((0.5 * r["t"] + 0.5 * r["t"] ** 2) - r["u"]) < 1e-9


def test_shards_are_gapless_reproducible_and_computable(spark):
    for n in (0, 1, 2, 39, 40, 257):
        rows = spark.range(n).withColumn("text", F.lit("same"))
        placed = sharding.assign_shards(rows, 7, ["id"], seed=3)
        found = {r["id"]: (r["shard"], r["slot"]) for r in placed.collect()}
        assert sorted(found.values()) == sorted((i % 7, i // 7) for i in range(n))
        again = {r["id"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(rows.repartition(5), 7, ["id"], 3).collect()}
        assert again == found
        numbers = {r["id"]: r["row_number"] for r in sharding.row_numbers(rows, ["id"]).collect()}
        assert all(sharding.locate(numbers[i], n, 7, 3) == found[i] for i in found)
    copies = spark.range(30).select(F.lit(1).alias("id"))
    assert sharding.assign_shards(copies, 4, ["id"]).select("shard", "slot").distinct().count() == 30
