"""Repetition measures against a plain count, text by text."""

import random
import re

from tidemark.llm.jobs import judge_repetition
from tidemark.llm.repetition import flag_repetitive, repetition_measures


def plain_count(text, lengths):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    again = [x for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i]]
    inside, copied = [], []
    for n in lengths:
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        inside.append({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(n)})
        copied.append({i + k for i, r in enumerate(runs) if runs.index(r) < i for k in range(n)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again),
            sum(map(len, lines)), sum(map(len, again)), [len(i) for i in inside], [sum(len(words[k]) for k in i) for i in copied])


def made_up_texts():
    """Texts made up for the test: odd white space, repeats within and across texts, and none at all."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x\nx\nx\n \n \n", "Ä😀 #*| b\u0085c\x0b\x0cd\r\n", "a " * 3000,
             "same line\nother\nsame line", "same line\n same line", "w1 w2 w3 w4 w5 w6", "w1 w2 w3 w4 w5 w6"]
    for _ in range(60):
        words = [rng.choice(["ab", "c", "döf", "gh$", "\n"]) for _ in range(rng.randint(1, 120))]
        texts.append(" ".join(words * rng.choice([1, 1, 2])))
    return texts


def test_equals_plain_count(spark):
    texts = made_up_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in repetition_measures(table, [2, 5, 7]).collect()}
    assert got == {i: plain_count(t, [2, 5, 7]) for i, t in enumerate(texts)}


def test_verdicts(spark):
    plain = " ".join(f"word{i}" for i in range(200))
    texts = {1: plain, 2: plain + " " + " ".join(["buy now at our new shop"] * 6), 3: "few words", 4: None,
             5: "\n".join([plain] + ["accept all the cookies here"] * 2), 6: " ".join(["again"] * 50)}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, kept int")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_repetition(table).collect()}
    assert got == {1: (False, True), 2: (False, True), 3: (True, False), 4: (True, False), 5: (False, True), 6: (True, False)}
    strict = {r["doc_id"]: r["repetitive"] for r in flag_repetitive(table, {5: 0.05}).collect()}
    assert strict == {1: False, 2: True, 3: False, 4: False, 5: False, 6: True}


def test_repeated_rows_null_ids_and_no_rows(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id string, text string")
    assert [r["n_words"] for r in repetition_measures(table, [5]).collect()] == [2, 2]
    assert repetition_measures(table.where("false"), [5]).collect() == []
