import random

import pytest

from quoteloom.llm.decontamination import edits_inside, leaked_passages, without_leaks


def test_changed_passages_are_found(documents, prose, spark):
    items = {i: prose(50 + i, n) for i, n in enumerate((12, 25, 60))}
    benchmark = spark.createDataFrame([*items.items(), (7, None), (8, "too short"), (9, "")], "item_id long, text string")
    words = items[1].split()
    edited = " ".join([*words[:6], "new", *words[7:15], *words[16:]])
    docs = documents(f"{prose(1)} {items[0].upper()}! {prose(2)}", f"{prose(3)}\n{edited}\n{prose(4)}", items[2], prose(5),
                     " ".join(items[2].split()[:20]), None, "", items[2])
    leaks = leaked_passages(docs.unionByName(docs), benchmark)
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in leaks.collect()} == {(0, 0, 0), (1, 1, 2), (2, 2, 0), (7, 2, 0)}
    assert leaks.count() == 4
    assert sorted(r["doc_id"] for r in without_leaks(docs, leaks).collect()) == [3, 4, 5, 6]
    assert leaked_passages(docs, benchmark.limit(0)).count() == 0
    assert leaked_passages(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_word_for_word(documents, prose, spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "name the seven seas of old maps")], "item_id long, text string")
    docs = documents(f"{prose(1)} who wrote hamlet {prose(2)}", "who wrote", "Name the seven seas of old maps", "who hamlet wrote")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in leaked_passages(docs, benchmark).collect()}
    assert found == {(0, 1, 0), (2, 2, 0)}


@pytest.mark.parametrize("n", [12, 20, 60, 150, 400])
def test_passages_at_the_limit_of_edits_reach_the_target_recall(documents, prose, spark, n):
    items = [prose(1000 + i, n).split() for i in range(100)]
    rng, replaced, mixed = random.Random(n), [], []
    for words in items:
        places = set(rng.sample(range(n), n // 5))
        replaced.append(" ".join("changed" if i in places else w for i, w in enumerate(words)))
        # A third of the words at these places goes, a third is changed, a third gets a neighbour.
        edit = {i: rng.choice(["", "changed", f"new {words[i]}"]) for i in places}
        mixed.append(f"{prose(5)} {' '.join(edit.get(i, w) for i, w in enumerate(words))} {prose(6)}")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = leaked_passages(documents(*replaced, *mixed), benchmark).where("doc_id % 100 = item_id").collect()
    assert sum(r["doc_id"] < 100 for r in found) >= 90 and sum(r["doc_id"] >= 100 for r in found) >= 90


def test_edits_inside_equals_the_full_table():
    rng = random.Random(4)
    for _ in range(300):
        pattern = [rng.randint(0, 3) for _ in range(rng.randint(1, 9))]
        text = [rng.randint(0, 3) for _ in range(rng.randint(0, 14))]
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for w in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(row[i] + (p != w), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert edits_inside(pattern, text)[0] == best
