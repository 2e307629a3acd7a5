"""Personal data: patterns against plain searches, and terms that reveal an entity. All data here is made up."""
import hashlib
import random
import re

import pytest

from gymstar.llm import personal_data

SCHEMA = "doc_id long, text string, text_key string, spans string, found string, near string"
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])]
    return sum(doubled) % 10 == 0


def plain_search(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m[0].split(".")),
             "card": lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 9 <= len(digits(m)) <= 15}
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid[k](m)]


def odd_texts():
    r = random.Random(1)
    pieces = ["a@b.c", "@", "x.y%", "1.2.3.4", "256.1.1.1", "007.1.2.3", "4111 1111 1111 1111", "4111111111111112", "+48 (22) 555-01-23", "+1", ".", "-",
              " ", "ż", "\n", "12", "0", "user+tag@mail.example.com", "@a.b", "日本"]
    return [None, "", " ", "@" * 50, "1" * 5000, *("".join(r.choices(pieces, k=r.randint(1, 12))) for _ in range(3000))]


def test_patterns_equal_plain_search(spark):
    texts = odd_texts()
    got = personal_data.personal_data_report(spark.createDataFrame([(i, t, "k", "s", "f", "n") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_search(texts[r["doc_id"]])
        line = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest() and r["spans"].startswith(line)
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(w[0] == k for w in want) for k in personal_data.KINDS]


@pytest.mark.parametrize("text", ["a" * 1_000_000, "1" * 1_000_000, "a@" * 300_000, "1." * 300_000, "+1 " * 300_000, "1 " * 500_000])
def test_long_texts_take_time_in_proportion(text):
    import time
    start = time.process_time()
    personal_data.entities(text)
    assert time.process_time() - start < 5


def people(spark):
    """An address beside one surname in differing sentences, a copied text, and texts without personal data."""
    r = random.Random(2)
    filler = lambda n: " ".join("".join(r.choices("abdeiklmnorstu", k=4)) for _ in range(n))
    rows = [f"{filler(12)} Kwiatkowska, {filler(2)} zk@example.com {filler(12)} (Kwiatkowska)" for _ in range(5)]
    rows += ["the same unusualword stands by copy@example.com in every copy"] * 6
    rows += [filler(30) for _ in range(60)] + ["Kwiatkowska alone", None, ""]
    return spark.createDataFrame([(i, t, "k", "s", "f", "n") for i, t in enumerate(rows)], SCHEMA), rows


def test_terms_that_reveal_an_entity(spark):
    docs, rows = people(spark)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs.union(docs.where("doc_id = 0"))).collect()}
    for i, text in enumerate(rows):
        told = [text[s["start"]:s["end"]] for s in found[i] if s["kind"] not in personal_data.KINDS]
        assert told == (["Kwiatkowska"] * 2 if i < 5 else [])
    clean = {r["doc_id"]: r for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == len(rows) and clean[0].__fields__ == docs.columns
    for i, text in enumerate(rows):
        if i < 5:
            assert "Kwiat" not in clean[i]["text"] and "[EMAIL]" in clean[i]["text"]
        else:
            assert clean[i]["text"] == (text and text.replace("copy@example.com", "[EMAIL]"))


def test_empty_table(spark):
    assert personal_data.personal_data_report(spark.createDataFrame([], SCHEMA)).count() == 0
