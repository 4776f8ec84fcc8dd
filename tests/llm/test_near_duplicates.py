from pyspark.sql import functions as F

from quoteloom.llm.components import components
from quoteloom.llm.near_duplicates import near_duplicates, one_per_class, pairs_apart


def changed(text, *positions):
    words = text.split()
    for p in positions:
        words[p] = "changed"
    return " ".join(words)


def test_copies_share_a_class_and_others_stay_alone(documents, prose):
    a, b = prose(1, 200), prose(2, 200)
    docs = documents(a, b, changed(a, 50), a, changed(b, 3, 190), prose(3), prose(1, 60), None, None, "", "", "one two",
                     "one two", "one three", "!!!", "???").withColumn("node", F.lit("x"))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert found == {0: 0, 2: 0, 3: 0, 1: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 11, 13: 13,
                     14: 14, 15: 15}
    kept = one_per_class(docs, near_duplicates(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(found.values()))
    assert kept.columns == docs.columns


def test_large_family_is_one_class(documents, prose):
    base = prose(9, 150)
    docs = documents(*(changed(base, i % 150) + f' {i}' for i in range(300)), *(prose(100 + i) for i in range(40)))
    classes = [r["class_id"] for r in near_duplicates(docs).collect()]
    assert classes.count(0) == 300 and len(set(classes)) == 41


def test_links_within_a_family_of_templated_pages_are_found(documents, prose):
    # Pages share a template and are just too different; each of the last 20 has half of its own part from an earlier page.
    template, n = prose(9, 172), 300
    pages = [f"{template} {prose(1000 + i, 14)} {prose(2000 + i, 14)}" for i in range(n)]
    pages += [f"{template} {prose(1000 + i, 14)} {prose(3000 + i, 14)}" for i in range(20)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(*pages)).collect()}
    assert found == {i: i % n for i in range(n + 20)}


def test_families_that_share_too_little_are_not_compared_text_by_text(spark):
    # Only what is left from a shared shingle on can be common to two texts: 82 of 100 is too little for 0.8, 95 is enough.
    rare = [(node, 7, few, left, 100.0, 99.0, node // 10) for first, few, left in ((0, True, 99.0), (10, False, 82.0), (20, False, 95.0))
            for node in range(first, first + 3)]
    rows = spark.createDataFrame(rare, "node long, shingle long, few boolean, left double, total double, common double, component long")
    found = {(r["a"], r["b"]) for r in pairs_apart(rows, 0.8).collect()}
    assert found == {(a, b) for a in range(3) for b in range(20, 23)}


def test_empty_table(documents, spark):
    assert near_duplicates(documents("x").limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (201, 202), (202, 201)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 160)} == {100}
    assert (found[200], found[201], found[202]) == (200, 201, 201)
