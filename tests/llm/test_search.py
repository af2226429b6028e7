import math
import re
from collections import Counter

import numpy as np
import pytest

from usagegauge.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_in_full(documents, query, k):
    """Scores of all documents, computed one by one."""
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_docs = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    scores = []
    for i, c in counts:
        score = 0
        for t in set(terms(query)) if c else ():
            held = sum(1 for _, o in counts if t in o)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
            m = 50 + 50 * c.total() * n_docs // length
            score += weight * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
        if score > 0:
            scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("cells", [search.BLOCK_CELLS, 300])
def test_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    monkeypatch.setattr(search, "BLOCK_TERMS", 12)
    random = np.random.default_rng(7)
    words = [f"w{i}" for i in range(30)] + ["É", "É".lower(), "A1", "a1", "x_y", "ça", "\x85"]
    text = lambda n: " ".join(words[int(len(words) * random.random() ** 2)] for _ in range(n))
    documents = [(i, text(int(n))) for i, n in enumerate(random.integers(0, 40, 150))]
    documents += [(200, documents[3][1]), (201, documents[3][1]), (202, None), (203, "—"), (204, "w1 " * 5000)]
    queries = [(i, text(8)) for i in range(12)] + [(20, None), (21, "unheard"), (22, "w1 W1 w2!w3")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, score int")
    found = search.search_documents(docs, asked, k=9).toPandas()
    for query, content in queries:
        own = found[found["item_id"] == query].sort_values("rank")
        assert list(zip(own["doc_id"], own["score"])) == ranked_in_full(documents, content, 9)
        assert own["rank"].tolist() == list(range(1, len(own) + 1))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search_documents(docs, asked).count() == 0
    assert search.search_documents(asked.toDF("doc_id", "text"), asked.limit(0)).count() == 0
