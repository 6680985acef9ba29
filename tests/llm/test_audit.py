"""The filter audit against a plain count that applies each order of the filters."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from paydecl.llm import audit

DOCS = "doc_id long, text string, source string, size int"
LABELS = "doc_id long, quality int, toxic int"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def plain_audit(docs, labels):
    judged = defaultdict(list)
    for doc_id, text, source, _ in docs:
        own = fails(text or "") | {"E": any((other or "") == (text or "") and i < doc_id for i, other, *_ in docs)}
        judged[source or ""].append(({k for k, v in own.items() if v}, labels.get(doc_id, (0, 0))))
    report, removals = {}, Counter()
    for part, rows in judged.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                removals[part, name] += len(gone)
                failing = sum(name in row[0] for row in rows)
                report[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(row[0] == {name} for row in rows),
                    sum(row[1][0] == 1 for row in gone), sum(row[1][1] == 1 for row in gone)]
    return {key: [*counts, removals[key[0], key[1][key[2] - 1]]] for key, counts in report.items()}


def test_every_order_of_the_filters(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "B# b"]
    for k in range(40):
        kinds, n = rng.choice([5, 5000]), rng.choice([150, 260])
        texts.append(" ".join(rng.choice(["w", "W" if k % 3 else "w", "ñ"]) + str(rng.randrange(kinds)) for _ in range(n)) + rng.choice(["", " 5%"]))
    docs = [(k, rng.choice(texts), rng.choice(["a", "b", None, ""]), 1) for k in range(150)]
    labels = {k: (rng.randrange(2), rng.randrange(2)) for k in range(0, 150, 2)}
    given_labels = spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS)
    found = {(r.part, r.filter_order, r.step): [r[c] for c in [*COUNTS, "shapley"]] for r in audit.audit(spark.createDataFrame(docs, DOCS), given_labels).collect()}
    assert found == plain_audit(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_rows_without_id_repeated_rows_and_few_counters(spark):
    docs = spark.createDataFrame([(None, "x", "s", 1), (None, "y", "s", 1), (2, "x", "s", 1), (2, "x", "s", 1), (3, "x", "s", 1), (4, "z", "s", 1)], DOCS)
    for most in (1, 1 << 28):
        masks = audit.failed_filters(docs, most_counters=most).withColumn("repeat", F.col("mask").bitwiseAND(audit.DUPLICATE) > 0)
        assert sorted((r.doc_id or 0, r.repeat) for r in masks.collect()) == [(0, False), (0, True), (2, False), (2, False), (3, True), (4, False)]


def test_no_documents_no_rows(spark):
    assert audit.audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).isEmpty()
