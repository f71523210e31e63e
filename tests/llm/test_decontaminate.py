"""Benchmark items in texts, as they are and with other numbers, names and units."""

from __future__ import annotations

from signalgrade.llm.decontaminate import benchmark_matches

ITEM = "A farmer called Anna sells 12 kg of apples to Peter, and later Anna gives 12 more apples to her old neighbour for free."
WORDS = "Why does the river bend twice before it reaches the old stone bridge near the market?"


def test_changed_slots_are_found_when_consistent(spark):
    changed = ITEM.replace("Anna", "Maria").replace("12", "35").replace("kg", "pounds")
    mixed = ITEM.replace("12 kg", "35 kg").replace("Anna", "Maria", 1)
    texts = {1: f"Some words before. {ITEM} And after.", 2: f"Intro text.\n{changed}", 3: f"Intro text.\n{mixed}", 4: WORDS.upper(),
             5: WORDS[:40], 6: "nothing of the kind is said in this text", 7: None, 8: "", 9: f"{ITEM} {ITEM} {WORDS}"}
    df = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(1, texts[1], "y")], "doc_id int, text string, item_id string")
    items = spark.createDataFrame([(0, ITEM), (1, WORDS), (2, None), (3, "too short"), (4, "")], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(df, items).collect()}
    assert got == {(1, 0), (2, 0), (4, 1), (9, 0), (9, 1)}
    assert benchmark_matches(df.limit(0), items).count() == benchmark_matches(df, items.limit(0)).count() == 0


def test_numbers_change_one_by_one(spark):
    item = "The shop sells 5 pens and 3 books to each child who waits 2 days for the 2 boxes that were ordered last week."
    texts = [item.replace("5 pens and 3", "4 pens and 4"), item.replace("2 days", "3 days").replace("2 boxes", "5 boxes")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(0, item)], "item_id int, text string")
    assert {(r.doc_id, r.share) for r in benchmark_matches(df, items).collect()} == {(0, 1.0), (1, 1.0)}


def test_items_without_ordinary_windows_are_found_word_for_word(spark):
    items = spark.createDataFrame([(0, "Compute 12 + 7 + 30 + 45"), (1, "Who was Ada?"), (2, "?!"), (3, WORDS)], "item_id int, text string")
    texts = ["Now compute 12 + 7 + 30 + 45, please.", "Compute 12 + 7 + 30 + 46", "who was ada", "Who was", "Ada? Who was", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(df, items).collect()} == {(0, 0), (2, 1)}
