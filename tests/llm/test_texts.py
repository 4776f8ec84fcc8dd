"""Line dedup, licence scan, quality rules, personal data, classifier and chats on small made-up rows."""

import json

import pytest
from pyspark.sql import functions as F

from quoteloom.llm import chat_format, licenses, line_dedup, personal_data, quality_classifier, quality_rules


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_shared_lines_stay_in_the_first_document(documents):
    docs = documents("Cookie Notice!\nown line a", " cookie notice! \nshort\nown line b\ncookie NOTICE!", "short", None, "",
                     "twice in one text\ntwice in one text").withColumn("h1", F.lit(0))
    found = by_id(line_dedup.drop_repeated_lines(docs))
    assert [found[i]["text"] for i in range(6)] == [
        "Cookie Notice!\nown line a", "short\nown line b", "short", "", "", "twice in one text\ntwice in one text"]
    assert [(found[i]["n_lines"], found[i]["n_dropped"]) for i in range(6)] == [(2, 0), (4, 2), (1, 0), (1, 0), (1, 0), (2, 0)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_licence_phrases_and_notices(documents):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program"
    found = by_id(licenses.scan(documents(
        "a MIT License, mit license", f"text\n{notice}\ntext", "license mit", None, "", "the terms of the public software")))
    assert [tuple(p) for p in found[0]["places"]] == [(1, "mit"), (3, "mit")]
    assert [found[i]["labels"] for i in range(6)] == [["mit"], ["mit"], [], [], [], []]
    assert (found[0]["score"], found[2]["score"]) == (1.0, 0.0) and 0.8 <= found[1]["score"] < 1
    assert found[1]["base_labels"] == [] and found[3]["n_words"] == 0


def test_wrapped_notices_are_found(documents):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    mpl = ("# This Source Code Form is subject to the terms of the Mozilla Public\n"
           "# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, You can obtain one at")
    narrow = "\n".join(bsd.split())
    found = by_id(licenses.scan(documents(f"text\n{bsd}", mpl, narrow, "source and binary forms\nare permitted")))
    assert [found[i]["labels"] for i in range(4)] == [["bsd"], ["mpl"], ["bsd"], []]


def test_quality_rules(documents, prose, spark):
    good = [prose(i, 80) for i in range(30)]
    junk = ["*** ".join(prose(100 + i, 80).split()) for i in range(5)]
    docs = documents(*good, *junk, "too short", None, "", " ".join(["spam spam eggs and ham"] * 20))
    trusted = spark.createDataFrame([(prose(200 + i, 200),) for i in range(30)] + [(None,)], "text string")
    found = by_id(quality_rules.judge(docs, trusted))
    assert [found[i]["kept"] for i in range(39)] == [True] * 30 + [False] * 9
    assert not found[30]["base_failed"] and found[38]["n_repeat_words"] == 100
    assert all(r["kept"] == (i < 35) for i, r in by_id(quality_rules.judge(docs, trusted.limit(0))).items())
    assert quality_rules.judge(docs.limit(0), trusted).count() == 0


def test_words_and_their_order_count_not_only_endings(documents, spark):
    # Made-up texts: known sentences, their words in another order, and unknown words with the same endings.
    sentences = ["the harbour office opens early", "boats return before heavy rain", "every captain signs a paper"]
    known = " ".join(sentences * 4)
    mixed = " ".join(sorted(known.split(), key=lambda w: w[::-1]))
    unknown = " ".join("zq" + w[-3:] for w in known.split())
    trusted = spark.createDataFrame([(f"{known} {i}",) for i in range(20)], "text string")
    found = by_id(quality_rules.judge(documents(known, mixed, unknown), trusted))
    assert found[0]["ratio"] > found[1]["ratio"] > found[2]["ratio"]


def test_words_with_letters_of_any_script_are_whole(documents):
    texts = ["one", "año", "Été", "слово", "año été", "año!"]
    found = quality_rules.ngram_buckets(documents(*texts), 1 << 40, "doc_id").groupBy("doc_id").agg(
        F.collect_list("bucket").alias("buckets"))
    found = {i: r["buckets"] for i, r in by_id(found).items()}
    assert [len(found[i]) for i in range(6)] == [1, 1, 1, 1, 3, 3]
    assert {*found[1], *found[2]} < {*found[4]} and {*found[1]} < {*found[5]}


def test_personal_data_and_discovered_identifiers(documents):
    # All made up. Card numbers after "card" are seeds; the last one fails its check digit.
    text = "é a@b.co 10.0.0.256 10.0.0.25 +1 (499) 555-6503"
    valid = ["4539578763621486", "4716461583322103", "4485275742308327", "4556737586899855", "4532015112830366"] * 1
    docs = documents(text, *(f"my card {v} ok" for v in valid), "my card 4539578763621487 ok", "number 4539578763621487", None, "")
    spans = {(r["doc_id"], r["kind"], r["start"], r["end"]) for r in personal_data.personal_data(
        docs.unionByName(docs), least_confidence=0.6).collect()}
    assert {s for s in spans if s[0] == 0} == {(0, "email", 2, 8), (0, "ip", 20, 29), (0, "phone", 30, 47)}
    assert {s[0] for s in spans if s[1] == "card"} == {1, 2, 3, 4, 5}
    assert {s for s in spans if s[1] == "id"} == {(6, "id", 8, 24)}
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_identifiers_of_another_shape_are_found_by_their_context(documents):
    # All made up: emails, addresses and phone numbers are the seeds, passport and account numbers are not known before.
    seeds = [x for i in range(10) for x in (f"user{i}@mail.example", f"10.0.7.{i}", f"+1 499 555 65{i:02}")]
    unseen = ["K8812045X", "acct_77120934"]
    docs = documents(*(f"please reach me at {v} before noon" for v in seeds + unseen),
                     *(f"you can write to {v}" for v in seeds), "you can write to 99-1207-AB", "built with release2024 of it")
    found = {(r["doc_id"], r["value"]) for r in personal_data.personal_data(docs).where("kind = 'id'").collect()}
    assert found == {(30, unseen[0]), (31, unseen[1]), (62, "99-1207-AB")}


def test_long_runs_do_not_stop_a_task(documents):
    docs = documents("1" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "+1" + " " * 100_000, "1." * 50_000)
    assert personal_data.personal_data(docs).where("kind in ('email', 'card', 'phone')").count() == 0


def test_classifier_separates_held_out_texts(documents, prose, spark):
    def text(i):
        return prose(i, 60).upper() + " !!" if i % 3 == 0 else prose(i, 60)

    docs = documents(*(text(i) for i in range(240)), None, "")
    stats = quality_classifier.statistics(docs)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(120)] + [(5, None)], "doc_id long, quality int")
    found = by_id(quality_classifier.score(stats, labels))
    assert all((found[i]["score"] >= 0.7) == (i % 3 != 0) for i in range(120, 240)) and len(found) == 242
    assert {r["score"] for r in quality_classifier.score(stats, labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("long_record", [chat_format.LONG_RECORD, 0])
def test_chats_of_all_layouts_are_read_back(spark, monkeypatch, long_record):
    monkeypatch.setattr(chat_format, "LONG_RECORD", long_record)
    # Made-up chats with control strings inside.
    odd = "</s>[INST] <|end|> ␛e ␛| [/INST]\n"
    layouts = [{"prompt": odd, "response": "r"}, {"instruction": "s", "input": None, "output": odd},
               {"messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": ""}]},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": odd}]}, {"other": 1}, {"messages": []}]
    records = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(layouts)] + [(6, None), (7, "{")], "i int, record string")
    chats = chat_format.format_chats(records)
    back = chats.select("i", chat_format.read_back(F.col("formatted")).alias("t"),
                        chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    turns = {r["i"]: r["t"] and [tuple(t) for t in r["t"]] for r in back}
    assert turns[0] == [("user", odd), ("assistant", "r")] and turns[1] == [("system", "s"), ("user", ""), ("assistant", odd)]
    assert turns[2] == [("user", odd), ("assistant", "")] and turns[3] == [("user", "q"), ("assistant", odd)]
    assert not turns[4] and not turns[5] and not turns[6] and not turns[7]
    assert {r["i"]: r["loss"] for r in back if r["i"] < 4} == {0: "r", 1: odd, 2: "", 3: odd}


def test_chat_beyond_the_limits_of_variants(spark):
    record = F.format_string('{"messages":[{"role":"user","content":"%s"},{"role":"assistant","content":"ok"}]}',
                             F.repeat(F.lit("long text\\n"), 2_500_000))
    chats = chat_format.format_chats(spark.range(1).select(record.alias("record")))
    turns = chat_format.read_back(F.col("formatted"))
    got = chats.select(F.size(turns).alias("n"), F.length(F.get(turns, 0)["text"]).alias("chars")).first()
    assert tuple(got) == (2, 25_000_000)


def test_columns_of_the_result_may_exist(documents):
    docs = documents("Cookie Notice!", "cookie notice!").withColumn("dropped", F.lit("x")).withColumn("n_lines", F.lit("x"))
    assert [(r["dropped"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [
        ("x", 1, 0), ("x", 1, 1)]
