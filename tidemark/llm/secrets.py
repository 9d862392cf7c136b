"""Secrets in texts: candidate strings, judged by a random forest.

Every value assigned to a credential's name is a candidate, and so is any run of 12 or
more key characters with a digit in it. Most rules that find secrets this way also find
card numbers, hashes, placeholders and other harmless strings; a random forest trained from labelled findings tells them apart by the length,
the changes between kinds of characters, the share of dictionary words, the path
and the neighbouring words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import sent_if_small

#: Findings of each label that the forest is trained on, at most.
TRAINING_FINDINGS = 10_000
#: Up to this number, documents with secrets are sent to every task when texts are redacted.
BROADCAST_DOCUMENTS = 500_000
#: Characters kept on each side of a finding, to judge it by its neighbours.
NEIGHBOURS = 60
#: Characters before a sign of assignment in which a credential's name ends.
NAME_REACH = 40
REDACTED = "[secret removed]"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_DIGIT = re.compile("[0-9]")
# Words that name a credential, and words that mark examples and other harmless ids.
_CREDENTIAL = re.compile(r"(?i)passw|passwd|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer")
_HARMLESS_PATH = re.compile(r"(?i)test|example|sample|mock|fixture|\.lock|vendor|doc")
_WORDS = re.compile(r"(?i)example|sample|dummy|change|your|here|test|key|token|secret|user|name|file|image|page|"
                    r"index|the|and|ing|tion|http|www|com|org|data|value|null|default|version|release|order|card")
# A credential's name up to the value that is assigned to it.
_PASSWORD = r"(?:passw(?:or)?d|passphrase|passwort|pwd)"
_NAME_END = r"s?(?:[_.-]?(?:key|base|value|string|hash|[0-9]+))*[\\\"'`\])]*\s*"
_ASSIGNS = r"[=:]+>?[^\S\n]*(?:(?:bearer|basic)[^\S\n]+)?"
_NAMED = re.compile(f"(?i)(?:{_PASSWORD}|secret|token|api.?key|access.?key|private.?key|credential|authori[sz]ation){_NAME_END}$")
_NAMED_PASSWORD = re.compile(f"(?i){_PASSWORD}{_NAME_END}{_ASSIGNS}[\"'`]?$")
_NAMED_TOKEN = re.compile(f"(?i)token{_NAME_END}{_ASSIGNS}[\"'`]?$")
_ASSIGNMENT = re.compile(f"(?i){_ASSIGNS}")
_ASSIGNED = re.compile(f"{_NAMED.pattern[:-1]}{_ASSIGNS}[\"'`]?$")
_VALUE = re.compile(r"""(["'`])(?P<quoted>(?:\\.|(?!\1)[^\\\n])+)\1|(?P<bare>[^\s"'`]\S*?)(?=[.,;:)\]}"'`]*(?:\s|$))""")
# Values that stand for a secret without being one, and code or paths that lead to one.
_PLACEHOLDER = re.compile(r"(?i)^(\$?\{.*\}?|\$\(.*|\$[A-Z_]+|%.*%|<.*>|\[[\w ]*\]?|[*x.?_-]+|null|none|nil|undefined|true|false|str|string|text|"
                          r"bool|boolean|int|integer|number|required|optional|password|secret|token)$")
_CODE = re.compile(r"^([A-Za-z_.]+[(\[].*|[A-Za-z_]+(\.[A-Za-z_]+)+|/(home|usr|var|etc|tmp|root|opt|run|mnt|srv|app|Users)(/.*)?)$")
_WORD_OR_NUMBER = re.compile(r"^([^\s0-9!-/:-@\[-\^`{-~]+|[0-9.,]+)$")
# Fixed forms of keys that providers hand out, each with its public prefix.
_PROVIDER_KEY = r"^(AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{10,}|AIza[0-9A-Za-z_-]{35}|sk_live_[0-9A-Za-z]{16,})$"

_FINDING = "id long, start long, length long, value string, before string, after string, path string, features array<double>"


def features(value: str, before: str, after: str, path: str) -> list[float]:
    """Numbers that the forest judges a finding by."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    n = len(value)
    return [
        float(n),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        *(kinds.count(k) / n for k in "dulo"),
        len(set(value)) / n,
        float(all(c in "0123456789abcdef" for c in value)),
        sum(len(m) for m in _WORDS.findall(value)) / n,
        float(bool(_HARMLESS_PATH.search(path))),
        float(path.count("/")),
        float(bool(_CREDENTIAL.search(before))),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(bool(_CREDENTIAL.search(after))),
        float(bool(_ASSIGNED.search(before))),
        float(bool(_NAMED_PASSWORD.search(before))),
        float(bool(_NAMED_TOKEN.search(before))),
        float(before.endswith(("'", '"', "`"))),
        float(bool(_PLACEHOLDER.search(value) or _CODE.search(value))),
        float(bool(_WORD_OR_NUMBER.search(value))),
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order and apart from each other."""
    runs = [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]
    spans: list[tuple[int, int]] = []
    for sign in _ASSIGNMENT.finditer(text):
        if spans and sign.start() < spans[-1][1] or not _NAMED.search(text[max(0, sign.start() - NAME_REACH):sign.start()]):
            continue
        if value := _VALUE.match(text, sign.end()):
            start, end = value.span(value.lastgroup)
            # A key within a placeholder, as its default, is a candidate of its own.
            if not (_PLACEHOLDER.search(text[start:end]) and any(start <= a < end for a, _ in runs)):
                spans.append((start, end))
    taken = iter(spans)
    value_span = next(taken, None)
    apart = []
    for a, b in runs:
        while value_span and value_span[1] <= a:
            value_span = next(taken, None)
        if not value_span or b <= value_span[0]:
            apart.append((a, b))
    return sorted(spans + apart)


def find_candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str | None = None) -> DataFrame:
    """All candidate strings of the whole texts, with place, neighbours and features.

    `start` counts code points from 0. A null text holds none; a null path is empty.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, path in zip(*(c.to_pylist() for c in batch.columns)):
                for start, end in candidate_spans(text or ""):
                    value, before, after = text[start:end], text[max(0, start - NEIGHBOURS):start], text[end:end + NEIGHBOURS]
                    rows.append({"id": doc, "start": start, "length": end - start, "value": value,
                                 "before": before, "after": after, "path": path or "",
                                 "features": features(value, before, after, path or "")})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("value", pa.string()),
                        ("before", pa.string()), ("after", pa.string()), ("path", pa.string()),
                        ("features", pa.list_(pa.float64()))])
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), path).mapInArrow(find, _FINDING)


def label_by_form(findings: DataFrame) -> DataFrame:
    """Label findings that speak for themselves, to train on where nobody has labelled any.

    A provider's fixed form, or a value assigned to a credential's name, is a secret
    (1). Placeholders, code that fetches a secret, and strings that nothing assigns are
    not (0), nor are single words and numbers as in `token: "noun"` or `secret = name`,
    if no quotes or password's name speak for them.
    """
    value, before = F.col("value"), F.col("before")
    bare = ~before.rlike("[\"'`]$")
    harmless = (value.rlike(_PLACEHOLDER.pattern) | bare & value.rlike(_CODE.pattern)
                | value.rlike(_WORD_OR_NUMBER.pattern) & (
                    before.rlike(_NAMED_TOKEN.pattern) | bare & ~before.rlike(_NAMED_PASSWORD.pattern)))
    return findings.withColumn("label", (value.rlike(_PROVIDER_KEY) | before.rlike(_ASSIGNED.pattern) & ~harmless).cast("double"))


def judge(findings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `probability`, the forest's belief that a finding is a secret.

    `labelled` has `features` and `label` (1 a secret, 0 not). Findings with equal
    features count once, and each label has a sample of its own, picked by hash: so
    neither rare secrets nor strings with many copies are crowded out. A forest can't
    learn from one label alone; findings are then judged by their form.
    """
    distinct = labelled.where("label is not null").select("features", F.col("label").cast("double")).distinct()
    secret, harmless = (distinct.where(F.col("label") == label).orderBy(F.xxhash64("features")).limit(TRAINING_FINDINGS)
                        for label in (1, 0))
    sample = secret.union(harmless).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return label_by_form(findings).select(*findings.columns, F.col("label").alias("probability"))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featuresCol="vector").fit(
        sample.withColumn("vector", array_to_vector("features")))
    judged = forest.transform(findings.withColumn("vector", array_to_vector("features")))
    return judged.select(*findings.columns, vector_to_array("probability")[1].alias("probability"))


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5,
                 id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Find secrets in whole texts: `doc_id`, `start`, `length`, `value`, `probability`.

    Without `labelled` findings the forest trains on those of the documents that
    label_by_form can label, and those that are secrets by their form stay secrets.
    """
    found = find_candidates(documents, id_col, text_col, path_col).checkpoint()
    if labelled is None:
        found = label_by_form(found)
        judged = judge(found, found).withColumn("probability", F.greatest("label", "probability"))
    else:
        judged = judge(found, labelled)
    return judged.where(F.col("probability") >= threshold).select(
        F.col("id").alias("doc_id"), "start", "length", "value", "probability")


def redact(documents: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the found secrets in the texts, and keep all documents and columns."""
    # A document's places are as many as its text has room for.
    places = secrets.groupBy(F.col("doc_id").alias("_secret_doc")).agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_places")).checkpoint()
    joined = documents.join(sent_if_small(places, BROADCAST_DOCUMENTS),
                            F.col(id_col) == F.col("_secret_doc"), "left")
    text = F.when(F.col("_places").isNull(), F.col(text_col)).otherwise(_without(F.col(text_col), F.col("_places")))
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in documents.columns])


def _without(text: Column, places: Column) -> Column:
    """The text between and after the places, joined by the mark of a removed secret."""
    last = F.element_at(places, -1)
    kept = F.transform(places, lambda x, i: F.substring(text, F.when(i == 0, 1).otherwise(
        F.get(places, i - 1)["start"] + F.get(places, i - 1)["length"] + 1).cast("int"),
        (x["start"] - F.when(i == 0, 0).otherwise(F.get(places, i - 1)["start"] + F.get(places, i - 1)["length"])).cast("int")))
    rest = F.substring(text, (last["start"] + last["length"] + 1).cast("int"), F.length(text))
    return F.concat(F.array_join(kept, REDACTED), F.lit(REDACTED), rest)
