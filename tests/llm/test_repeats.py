import numpy as np
import pytest

from usagegauge.llm import repeats


def removed_by_comparing(texts, length):
    """Every passage against every other one."""
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for s in range(len(d) - length + 1):
            count[d[s: s + length]] = count.get(d[s: s + length], 0) + 1
    kept = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for s in range(len(d) - length + 1):
            if count[d[s: s + length]] > 1:
                gone[s: s + length] = True
        kept.append(bytes(np.frombuffer(d, dtype=np.uint8)[~gone]))
    return kept


def corpus():
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdeé"), size=random.integers(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (12, 30, 60, 200)]
    texts = [text(int(n)) for n in random.integers(0, 80, size=60)]
    for i in range(0, 60, 2):
        texts[i] += passages[random.integers(4)] + text(5) + passages[random.integers(4)][3:]
    texts += [texts[0], texts[2][:-30] + "x" + texts[2][-30:], None, "", "short", "ab" * 200, "z" * 150, texts[4] * 3]
    return texts


@pytest.mark.parametrize("variants", [repeats.MAX_VARIANTS, 2])
def test_equals_comparing_all_passages(spark, monkeypatch, variants):
    monkeypatch.setattr(repeats, "MAX_VARIANTS", variants)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 4000)
    monkeypatch.setattr(repeats, "_SLICE", 1000)
    texts = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in repeats.remove_repeated_passages(df, length=40).collect()}
    expected = removed_by_comparing(texts, 40)
    assert sum(map(len, expected)) < sum(len((t or "").encode()) for t in texts)
    for i, text in enumerate(texts):
        data, at, kept = (text or "").encode(), 0, b""
        for start, end in found[i]["spans"] or ():
            kept, at = kept + data[at:start], end
        assert bytes(found[i]["kept"]) == expected[i] == kept + data[at:]
        assert found[i]["n_bytes"] == len(data)


def test_rows_without_or_with_equal_ids(spark):
    long = "".join(map(chr, np.random.default_rng(1).integers(97, 123, 300)))
    df = spark.createDataFrame([(None, long), (None, "other"), (1, long), (1, "text"), (1, "text")], "doc_id long, text string")
    kept = sorted(bytes(r["kept"]) for r in repeats.remove_repeated_passages(df, length=100).collect())
    assert kept == [b"", b"", b"other", b"text", b"text"]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeated_passages(df).count() == 0


def test_longest_matches():
    random = np.random.default_rng(5)
    text = random.integers(97, 100, 300).astype(np.uint8)
    text[200:260] = text[20:80]
    found, data = repeats.RunLengthIndex(text).longest_matches(), text.tobytes()
    for i in range(300):
        longest = max(n for n in range(301 - i) if n == 0 or data.find(data[i:i + n]) != i or data.find(data[i:i + n], i + 1) != -1)
        assert found[i] == longest
