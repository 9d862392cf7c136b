"""Languages of made-up sentences, by all evidence and by held-out accuracy."""

import random

from tidemark.llm.language import identify_languages, page_evidence, train_triples

WORDS = {"de": "der die und nicht schön über Straße werden zwischen möchte", "en": "the and with which would through another thing they been",
         "fr": "le les une être après déjà avec pour français cette"}


def sentences(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(4, 40))), lang, f"www.{lang}.example"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    columns = "doc_id long, text string, lang string, host string"
    languages = sorted(WORDS)
    model = train_triples(spark.createDataFrame(sentences(1, 300), columns), languages, "doc_id", "text", "lang")
    held_out = sentences(2, 200)
    odd = [(900, None, "en", "x"), (901, "... 123 !!", "en", None), (902, "", None, None), (903, "the and", "fr-FR", None)]
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(held_out + odd, columns), model, languages,
                                                      declared_col="lang", host_col="host").collect()}
    assert len(got) == 204
    assert sum(got[i]["text_language"] == lang for i, _, lang, _ in held_out) >= 196
    assert sum(got[i]["language"] == lang for i, _, lang, _ in held_out) >= 198
    assert [got[i]["language"] for i in (900, 901, 902)] == [None] * 3 and got[903]["text_language"] == "en"
    none = spark.createDataFrame([], columns)
    assert identify_languages(none, model, languages, host_col="host").collect() == []


def test_markup_and_address_help_with_short_pages(spark):
    columns = "doc_id long, text string, lang string, host string"
    languages = sorted(WORDS)
    model = train_triples(spark.createDataFrame(sentences(1, 300), columns), languages, "doc_id", "text", "lang")
    rng = random.Random(6)
    truth = {i: rng.choice(languages) for i in range(300)}
    pages, texts = [], []
    for i, lang in truth.items():
        word = rng.choice([rng.choice(WORDS[lang].split()), "e"])  # one letter could be of any language
        said = rng.choice([lang, lang, lang, "en"])
        suffix = {"en": "com"}.get(lang, lang)
        pages.append((i, f"https://me@www.site{i % 7}.{suffix}:80/x", f"<!doctype html><HTML class=a lang='{said}-XX'><p>{word}"))
        texts.append((i, word))
    odd = [(900, None, None), (901, "nothing", "<p>the and with"), (902, "http://[", "<html xml:lang=fr>")]
    evidence = page_evidence(spark.createDataFrame(pages + odd, "page_id long, url string, html string"),
                             spark.createDataFrame(texts + [(i, "the and") for i, _, _ in odd], "page_id long, text string"))
    assert {tuple(r)[2:] for r in evidence.where("page_id >= 900").collect()} == {(None, None), ("fr", "[")}
    got = identify_languages(evidence, model, languages, "page_id", declared_col="declared", host_col="host").collect()
    fused, alone = (sum(r[c] == truth.get(r["page_id"]) for r in got) for c in ("language", "text_language"))
    assert len(got) == 303 and fused > 285 and fused > alone + 15, (fused, alone)
