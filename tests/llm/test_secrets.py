"""Secret scans of made-up texts; every credential here is invented for the test."""

import random

from tidemark.llm import secrets as scan
from tidemark.llm.secrets import REDACTED, find_secrets, redact


def made_up_documents(seed):
    """Texts with an invented credential, a card number or neither, and what they should become."""
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        before, after = "Größe 😀 some words " * rng.randrange(3), " and more words"
        hexes = "a1" + "".join(rng.choices("0123456789abcdef", k=30))
        kind = i % 4
        if kind == 0:
            rows.append((i, f"{before}password={hexes}{after}", f"{before}password={REDACTED}{after}"))
        elif kind == 1:
            key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOP234567", k=14)) + "Q7"
            rows.append((i, f"{before}{key}{after}", f"{before}{REDACTED}{after}"))
        else:
            text = before + ("".join(rng.choices("0123456789", k=16)) if kind == 2 else "") + after
            rows.append((i, text, text))
    return rows


def test_secrets_go_and_all_else_stays(spark):
    rows = made_up_documents(1)
    extra = [(1000, None, None), (1001, "", ""), (1002, rows[0][1] + rows[0][1], rows[0][2] + rows[0][2])]
    docs = spark.createDataFrame([(i, t, "s", 5) for i, t, _ in rows + extra], "doc_id long, text string, source string, length int")
    secrets = find_secrets(docs, path_col="source").checkpoint()
    got = redact(docs, secrets)
    assert got.columns == docs.columns
    result = {r["doc_id"]: r["text"] for r in got.collect()}
    assert len(result) == len(rows + extra)
    assert [i for i, _, want in rows + extra if result[i] != want] == []


def test_tables_without_findings(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(none).collect() == [] and redact(none, find_secrets(none)).collect() == []


def test_rare_secrets_are_found_among_many_harmless_strings(spark, monkeypatch):
    monkeypatch.setattr(scan, "TRAINING_FINDINGS", 20)
    rng = random.Random(3)
    # Made-up card numbers, each of its own or all copies of one, and two made-up passwords.
    cards = ["".join(rng.choices("0123456789", k=rng.randrange(12, 30))) for _ in range(400)]
    for harmless in (cards, cards[:1] * 400):
        texts = [f"card {c} of " + "x" * rng.randrange(9) for c in harmless] + ["password=a1b2c3d4e5f60718", "password=0f1e2d3c4b5a6978"]
        found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r["doc_id"] for r in found.collect()} == {400, 401}


def test_labels_of_one_kind_drop_no_evident_secret(spark):
    docs = spark.createDataFrame([(1, "password=a1b2c3d4e5f60718"), (2, "card 4207051279108084")], "doc_id long, text string")  # made up
    for label in (0.0, 1.0):
        labelled = scan.find_candidates(docs).selectExpr("features", f"double({label}) as label")
        assert [r["doc_id"] for r in find_secrets(docs, labelled).collect()] == [1]


def test_values_of_any_form_assigned_to_a_credential_are_found(spark):
    # Made-up credentials, and the text that each leaves.
    secret = [("password=hunter2 and more", "hunter2"), ('secret="correct-horse-battery";', "correct-horse-battery"),
              ("pwd=Tr0ub4dor&3", "Tr0ub4dor&3"), ('{"db_password": "two words, é!", "user": "me"}', "two words, é!"),
              ("Password: swordfish.", "swordfish"), ("SECRET_KEY='a\\'b'", "a\\'b"), ("PASSWORD1=123456\nUSER=me", "123456"),
              ("Authorization: Bearer abc1.def", "abc1.def"), ("token=https://h.example/a1b2c3d4e5f6a7b8?x", "https://h.example/a1b2c3d4e5f6a7b8?x"),
              ("password=${DB:-a1b2c3d4e5f6a7b8}", None), ("password=''", None), ("password: ${DB_PASSWORD}", None),
              ("max_tokens = 1024", None), ("token: noun", None), ('{"token": "größe"}', None), ("PWD=/home/me", None), ("tokenizer=fast", None), ("token = read_token(path)", None)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(secret)], "doc_id long, text string")
    found = find_secrets(docs).checkpoint()
    assert {r["doc_id"]: r["value"] for r in found.collect()} == {i: v for i, (_, v) in enumerate(secret) if v}
    assert {r["doc_id"]: r["text"] for r in redact(docs, found).collect()} == {
        i: t.replace(v, REDACTED) if v else t for i, (t, v) in enumerate(secret)}
