"""The whole corpus pipeline, and how its stages treat near copies and rows without an id of their own. All texts are invented."""
import random

from pyspark.sql import functions as F

import corpus_pipeline
from gymstar.llm import line_dedup, mixing, near_duplicates, quality_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string, _key string"


def prose(n_words, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "lo", "ti", "ne", "ru", "sa"]) for _ in range(r.randint(1, 4))) for _ in range(n_words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "site", len(t or ""), "x", "y") for i, t in rows], DOCS)


def test_near_copies_keep_their_lines_until_one_is_chosen(spark):
    shared = "\n".join(prose(40, s) for s in range(12))
    rows = [(i, f"Site menu\n{shared}\nprinted on day {i}") for i in range(10)]
    rows += [(i, f"Site menu\n{prose(120, 100 + i)}") for i in range(10, 100)]
    cleaned = line_dedup.drop_boilerplate_lines(table(spark, rows))
    assert cleaned.where("contains(text, 'Site menu')").count() == 0
    left = near_duplicates.drop_near_duplicates(cleaned).where("doc_id < 10").collect()
    assert [(r["doc_id"], r["text"]) for r in left] == [(0, f"{shared}\nprinted on day 0")]


def test_rows_without_an_id_of_their_own_stay(spark):
    rows = [(None, prose(90, 1)), (None, prose(90, 2)), (7, prose(90, 3)), (7, prose(90, 4)), (8, prose(90, 3)), (None, prose(90, 4)), (9, "too short")]
    docs = table(spark, rows)
    good = quality_rules.keep_good(docs, docs.where("doc_id < 0").select("doc_id"), "lang")
    assert good.columns == docs.columns and good.count() == 6
    single = near_duplicates.drop_near_duplicates(good)
    texts = sorted((r["doc_id"] or 0, r["text"]) for r in single.collect())
    assert texts == sorted([(0, prose(90, 1)), (0, prose(90, 2)), (7, prose(90, 3)), (7, prose(90, 4))])
    mixed = mixing.mix(single, weights=(1,), budget=2.0)
    assert mixed.columns == docs.columns and mixed.groupBy("text").count().where("count = 2").count() == 4


def test_pipeline_over_whole_tables(spark, sf_dir, odd_dir):
    encoded = corpus_pipeline.run(spark, sf_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    n, ids = encoded.count(), encoded.select("doc_id").distinct()
    assert ids.join(docs, "doc_id", "left_anti").count() == 0
    assert 0 < ids.count() <= n <= 2 * docs.count()
    assert encoded.where(F.size("piece_ids") == 0).count() < n / 10
    assert corpus_pipeline.run(spark, odd_dir).columns == ["doc_id", "piece_ids"]
