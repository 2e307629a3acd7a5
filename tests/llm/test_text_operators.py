"""Text operators against brute force, exact round trips and held-out accuracy, on rows built here."""
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gymstar.llm import (language_model, line_dedup, mixing, near_duplicates, neighbours, pieces, quality_classifier,
                         quality_rules, queries, tool_calls, toxicity)

DOCS = "doc_id long, text string, source string, score string, dropped_lines string"


def made_up(n_words, seed):
    """Invented words; they stand for real text in these tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "lo", "ti", "ne", "ru", "sa"]) for _ in range(r.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="module")
def texts():
    """Odd rows: null, empty and blank texts, copies, near copies, one long text."""
    base = made_up(300, 1)
    return [None, "", " \n\t ", "one two", base, base, base + " more", base.replace("ba", "Ba", 1), made_up(30_000, 2),
            "line\n" * 30, "日本 语  x", *(made_up(60, s) for s in range(10, 30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    marks = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, n in enumerate(marks) if (m ^ n).bit_count() <= 3) for m in marks]
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        i: (f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, group))}
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_bucket_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    center = rng.integers(0, 1 << 62, 4).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (4, 60)).astype(np.uint64)
    members = np.unique(np.concatenate([center, (center[:, None] ^ flips).ravel()]))
    a, b = near_duplicates.spanning_links(members, 3)
    assert all(np.bitwise_count(a ^ b) <= 3) and len(a) == len(members) - 4


def test_line_dedup_drops_only_common_lines(spark, empty):
    rows = [(i, f"own line {i}\n  Subscribe now \n\nrare" if i < 12 else f"own {i}\nSubscribe now", "a" if i < 12 else None) for i in range(40)]
    rows += [(90, None, "a"), (91, "", "a"), (92, "Subscribe now", "b")]
    docs = spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCS)
    out = {r["doc_id"]: r for r in line_dedup.drop_boilerplate_lines(docs, ratio=0.9, min_pages=5).collect()}
    assert len(out) == len(rows)
    assert out[0]["text"] == "own line 0\n  Subscribe now \n\nrare"  # 12 of 14 pages
    assert out[20]["text"] == "own 20" and out[20]["dropped_lines"] == 1  # pages without a host
    assert out[90]["text"] is None and out[91]["text"] == "" and out[92]["text"] == "Subscribe now"
    assert line_dedup.drop_boilerplate_lines(empty).count() == 0


def test_line_dedup_keeps_blank_lines_and_odd_columns(spark):
    rows = [(i, f"page {i}\r\n\r\n\t\r\nshared line\r\nend of {i}", "s", "a", "b") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _lines string, _row string")
    out = line_dedup.drop_boilerplate_lines(docs)
    assert out.columns == [*docs.columns, "dropped_lines"]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {i: f"page {i}\r\n\r\n\t\r\nend of {i}" for i in range(20)}


def test_line_dedup_counts_copies_of_a_page_once(spark):
    copied = "first line\nsecond line"
    rows = [(i, copied if i < 50 else f"own {i}\nSubscribe now", "a", "", "") for i in range(100)]
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(out[i] == (copied if i < 50 else f"own {i}") for i in range(100))


def test_mix_meets_targets(spark, docs, empty):
    many = spark.createDataFrame([(i, made_up(i % 50 + 1, i), "abc"[i % 3] if i % 11 else None, "", "") for i in range(3000)], DOCS)
    rows = mixing.mix_counts(many).toPandas()
    assert rows["copies"].between(0, 2).all()
    by_source = (rows.assign(taken=rows["size"] * rows["copies"]).groupby(rows["source"].fillna("~"))
                 .agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first")))
    assert by_source["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    weights = dict(zip(by_source.index, (3, 1, 2, 3)))
    levels = [r.target / weights[s] for s, r in by_source.iterrows() if r.target < 2 * r["size"] - 1e-6]
    assert max(levels) == pytest.approx(min(levels))
    assert all(r.target / weights[s] <= max(levels) + 1e-6 for s, r in by_source.iterrows())
    assert (by_source["taken"] - by_source["target"]).abs().max() < 200
    again = mixing.mix_counts(many.repartition(7)).toPandas()
    assert rows.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    assert mixing.mix(many).count() == rows["copies"].sum()
    assert mixing.mix_counts(docs).count() == docs.count() and mixing.mix_counts(empty).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdict(spark, docs, texts, empty):
    trusted = docs.where("doc_id > 10").select("doc_id")
    out = {r["doc_id"]: r for r in quality_rules.judge(docs, trusted).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {i: tuple(r[n] for n in names) for i, r in out.items()} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert not any(out[i]["kept"] for i in (0, 1, 2, 3, 9, 10)) and all(out[i]["kept"] for i in range(11, len(texts)))
    junk = spark.createDataFrame([(1000 + i, " ".join(w + "%%%" for w in made_up(60, i).split()), "j", "", "") for i in range(40)], DOCS)
    kept = quality_rules.keep_good(docs.union(junk), trusted)
    assert kept.columns == docs.columns and kept.where("doc_id >= 1000").count() == 0
    assert quality_rules.judge(empty, trusted).count() == 0


def test_every_document_labelled_as_good_is_trusted(spark, tmp_path):
    labels = spark.range(30_000).selectExpr("id AS doc_id", "int(id % 6 > 0) AS quality")
    labels.union(labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.trusted_documents(spark, str(tmp_path)).count() == 25_000


def test_quality_verdict_shuffles_no_texts(spark, docs):
    rows = quality_rules._bucket_rows(docs.select("doc_id", "text"), docs.select("doc_id"))
    plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any(re.search(r"\btext#", columns) for columns in shuffled)


def test_quality_verdict_spares_good_text_that_is_rare_among_trusted(spark):
    # Invented words of two languages; few texts of the second one are trusted, and one unlabelled text has many copies.
    other = lambda i: made_up(60, i).translate(str.maketrans("abeilnorstu", "ogywkmupfdi"))
    rows = [(i, other(i) if i % 4 == 0 else made_up(60, i), "", "", "") for i in range(400)]
    rows += [(1000 + i, other(999), "", "", "") for i in range(300)]
    rows += [(2000 + i, " ".join(w + "%%%" for w in made_up(60, i).split()), "", "", "") for i in range(40)]
    second = (F.col("doc_id") < 1000) & (F.col("doc_id") % 4 == 0) | F.col("doc_id").between(1000, 1999)
    many = spark.createDataFrame(rows, DOCS).withColumn("lang", F.when(~second, "x"))
    trusted = many.where("doc_id < 400 AND (lang = 'x' AND doc_id % 5 > 0 OR lang IS NULL AND doc_id % 20 = 0)")
    kept = [r["doc_id"] for r in quality_rules.keep_good(many, trusted, "lang").select("doc_id").collect()]
    assert sum(i < 400 for i in kept) >= 396 and sum(1000 <= i < 2000 for i in kept) == 300 and max(kept) < 2000


def test_quality_verdict_on_languages_with_few_trusted_texts(spark):
    rows = [(i, made_up(60, i), "", "", "", "y" if i < 4 else "x") for i in range(200)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in made_up(60, i).split()), "", "", "", "y") for i in range(50)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    kept = [r["doc_id"] for r in quality_rules.keep_good(docs, docs.where("doc_id < 1000").select("doc_id"), "lang").collect()]
    assert max(kept) < 1000 and len(kept) >= 190 and len({0, 1, 2, 3} & set(kept)) >= 3


def test_many_lists_of_pieces_are_decoded_together():
    import pyarrow as pa
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["two  words", "", "über 😀", "\n"]
    ids = [np.frombuffer(e, np.int32).tolist() for e in model.encode(texts, {})]
    assert model.decode_lists(pa.array([None, *ids, None], pa.list_(pa.int32()))) == ["", *texts, ""]
    assert model.decode_lists(pa.array([None, []], pa.list_(pa.int32()))) == ["", ""]


def test_pieces_equal_the_library(docs, texts, empty):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    code = "    def f(x):\n        return {'a':  x}  # 😀 \x00 ====  internationalisation"
    rows = docs.union(docs.limit(1).select(F.lit(99).cast("long"), F.lit(code), "source", "score", "dropped_lines"))
    encoded = pieces.encode_documents(rows, path)
    wanted = {**dict(enumerate(texts)), 99: code}
    assert {r["doc_id"]: r["piece_ids"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in wanted.items()}
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in wanted.items()}
    assert pieces.encode_documents(empty, path).count() == 0


def test_quality_classifier_tells_held_out_junk(spark, docs, empty):
    rows = [(i, made_up(80, i) if i % 2 else made_up(80, i).upper() + "!!", "", "", "") for i in range(300)]
    many = spark.createDataFrame(rows, DOCS)
    labels = many.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    model = quality_classifier.fit(many, labels)
    scores = quality_classifier.score_quality(many.where("doc_id >= 200"), model).toPandas()
    assert ((scores["score"] > 0.5) == (scores["doc_id"] % 2 == 1)).all()
    odd = quality_classifier.score_quality(docs, model).toPandas()
    assert len(odd) == docs.count() and odd["score"].between(0, 1).all()
    untaught = quality_classifier.fit(empty, labels)
    assert quality_classifier.score_quality(docs, untaught).where("score != 0.5").count() == 0


def test_toxic_spans_and_scores(spark, docs, empty):
    # "grumblewort" is an invented insult.
    insult = lambda i: made_up(40, i) + " Grumblewort, " + made_up(40, i + 5000)
    many = spark.createDataFrame([(i, insult(i) if i % 4 == 0 else made_up(81, i), "", "", "") for i in range(600)], DOCS)
    labels = many.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = toxicity.fit(many, labels)
    out = toxicity.score_toxicity(many.where("doc_id >= 400"), model).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in out)
    assert all(insult(r["doc_id"])[s["start"]:s["end"]] == "Grumblewort," for r in out for s in r["spans"])
    assert toxicity.score_toxicity(docs, model).where("score BETWEEN 0 AND 0.5").count() == docs.count()
    assert toxicity.score_toxicity(docs, toxicity.fit(empty, labels)).count() == docs.count()


def test_toxicity_learns_from_thousands_of_labels(spark, tmp_path, monkeypatch):
    ids = spark.range(9000).withColumnRenamed("id", "doc_id")
    ids.withColumn("text", F.lit("some words")).write.parquet(f"{tmp_path}/documents.parquet")
    ids.withColumn("toxic", F.lit(0)).write.parquet(f"{tmp_path}/labels.parquet")
    learnt = []
    monkeypatch.setattr(toxicity, "fit", lambda docs, labels: learnt.append(labels.count()) or toxicity.train([], np.zeros(0)))
    queries.document_toxicity(spark, str(tmp_path))
    assert learnt == [ids.where("crc32(cast(doc_id AS string)) % 3 != 1").count()]


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    lengths, links = np.array([3, 0, 5, 1]), rng.random((2, 2)) + 0.1
    odds = rng.random(9) * 3
    wanted, start = [], 0
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        for tags in np.ndindex(*[2] * n):
            weight = np.prod([odds[start + i] ** t for i, t in enumerate(tags)]) * np.prod([links[a, b] for a, b in zip(tags, tags[1:])])
            total, toxic = total + weight, toxic + weight * np.array(tags)
        wanted += list(toxic / total)
        start += n
    assert toxicity.chain_marginals(odds, lengths, links)[0] == pytest.approx(wanted)


def test_language_model_base_is_exact_and_copies_score_higher(docs, texts, empty):
    out = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") != 5).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i != 5 for w in t)
    total = sum(seen.values())
    for i, t in enumerate(tokens):
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in t)
        assert out[i]["base_score"] == pytest.approx(base) and out[i]["n_known"] == sum(w in seen for w in t)
        assert (out[i]["n_tokens"], out[i]["train_tokens"]) == (len(t), total)
    assert out[5]["score"] > out[5]["base_score"]  # a copy of texts that were learnt
    assert language_model.score_documents(empty, F.lit(True)).count() == 0


def test_language_model_knows_pairs_seen_once(spark):
    texts = ["alpha beta", "gamma delta", "alpha beta", "alpha delta"]
    rows = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    score = {r["doc_id"]: r["score"] for r in language_model.score_documents(rows, F.col("doc_id") < 2).collect()}
    assert score[2] > score[3] + 0.01


def test_language_model_keeps_every_pair_and_parts_change_nothing(spark, monkeypatch):
    texts = [made_up(4000, s) for s in range(40, 44)]
    rows = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts * 2)], DOCS).repartition(3).cache()
    scores = lambda: {r["doc_id"]: r["score"] for r in language_model.score_documents(rows, F.col("doc_id") < 3).collect()}
    monkeypatch.setattr(language_model, "SEGMENT_ENTRIES", 1400)
    whole = scores()
    monkeypatch.setattr(language_model, "PART_SEGMENTS", 4)
    assert scores() == whole
    assert whole[4] == whole[0] > whole[3] + 100  # learnt texts against one that was not


def test_probabilities_after_any_word_add_up_to_one(spark, scratch):
    r = random.Random(4)
    names = [f"w{i}" for i in range(12)]
    text = " ".join(r.choices(names, range(1, 13), k=8000))
    counts = language_model.ngram_counts(spark.createDataFrame([(text,)], "text string")).cache()
    segments = language_model.write_filter(counts, f"{scratch}/filter")
    model = language_model.LanguageModel(language_model.filter_parts(spark.read.parquet(f"{scratch}/filter"), segments), segments, segments, 8001, 13)
    known, _ = language_model.token_keys([" ".join(names).encode()])
    unknown, _ = language_model.token_keys([b"never"])
    for before in (*known, unknown[0]):
        keys = np.array([k for after in known for k in (before, after)], np.uint64)
        distinct, at = np.unique(keys, return_inverse=True)
        with np.errstate(over="ignore"):
            assert (10 ** model.log_probabilities(keys, distinct, at)[1::2]).sum() == pytest.approx(1, abs=0.1)  # counts are rounded to levels


def test_count_levels_follow_their_lowest_counts(spark):
    low = language_model.LEVELS[:120]
    counts = sorted({int(n) + d for n in low for d in (-1, 0, 1)} - {0})
    rows = spark.createDataFrame([(n,) for n in counts], "n long").select("n", language_model.level_of(F.col("n")).alias("level")).collect()
    assert all(r["level"] == (low <= r["n"]).sum() for r in rows)


def test_frequent_words_stay_within_their_bound(spark, monkeypatch):
    words = spark.createDataFrame([(i, i // 10 + 1) for i in range(100)], "key long, n long")
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 45)
    tokens, distinct, top = language_model.frequent_words(words)
    assert (tokens, distinct) == (550, 100) and sorted(top["n"].to_pylist()) == sorted(i // 10 + 1 for i in range(70, 100))
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    assert language_model.frequent_words(words)[2].num_rows == 0


def test_neighbours_reach_recall_and_break_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 20)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    rows += [(5000, None, 0), (5050, [0.0] * 20, 0), (5100, [float("nan")] * 20, 0), (5150, [None] * 20, 0), rows[7]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q, own in found.groupby("query_id"):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -cosine.round(12)))[:5]) & set(own["vec_id"]))
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 30
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == [0, 101, 102, 103, 104]
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_tool_calls_follow_what_they_need(spark):
    # Invented calls: a chain written backwards, a circle, a bad argument, an unknown tool, repeated rows.
    calls = [(1, f"c{i}", 20 - i, "add", '{"b": 2, "a":%d}' % i, f"c{i - 1}" if i else None) for i in range(12)]
    calls += [(2, "x", 1, "add", '{"a":1}', "y"), (2, "y", 2, "add", '{"a":1}', "x"), (3, "p", 1, "add", '{"a":"1"}', "gone"),
              (3, "q", 2, "sub", None, None), (3, "r", 3, "add", "{", None), calls[0], (None, "n", 1, "add", None, None)]
    results = [(1, f"c{i}", 30, "done") for i in range(11)] + [(9, "z", 1, "lost")]
    out = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("add", '{"type":"object","required":["a"],"properties":{"a":{"type":"integer"}}}')], "name string, schema string"))
    rows = {(r["conv_id"], r["call_id"]): r for r in out.collect()}
    assert len(rows) == out.count() == 18
    assert [rows[1, f"c{i}"]["level"] for i in range(12)] == list(range(12))
    assert rows[1, "c3"]["message"] == '{"arguments":{"a":3,"b":2},"id":"c3","name":"add","result":"done"}'
    assert [rows[k]["status"] for k in [(1, "c0"), (1, "c11"), (2, "x"), (3, "p"), (3, "q"), (3, "r"), (9, "z")]] == [
        "ok", "no result", "circular", "bad arguments: $.a is no integer", "unknown tool", "bad arguments: no JSON", "no call"]
