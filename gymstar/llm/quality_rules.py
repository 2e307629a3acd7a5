"""Rule-based quality filter: plain text counts, then a likelihood ratio of hashed n-grams.

The ratio compares how likely a document's words and word pairs are in trusted
text with how likely they are in the corpus at large. Both models are
multinomials over hash buckets, so their size is fixed. Everything that touches text is built from
Spark's own functions.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymstar.llm.common import cut_lineage, matching_rows, row_key, words

BUCKETS = 10_000
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
PARTS = 5  # of the trusted texts, each left out once to see how unlabelled good text rates
SPREADS = 2
FEWEST = 5

_PART = f"cast(pmod(xxhash64(text), {PARTS}) AS int)"
# The hash of the pair that word i (hash h) ends; the first word follows a start mark.
_PAIR = "xxhash64(coalesce(get(_hashes, i - 1), 0L), h)"
_BUCKET = f"h -> cast(pmod(h, {BUCKETS}) AS smallint)"


def _with_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with the hashes of words and pairs. The words themselves would be costly to copy at every further step."""
    return (docs.withColumn("_hashes", F.transform(words(F.col("text")), lambda word: F.xxhash64(word)))
            .withColumn("_ends", F.expr(f"transform(_hashes, (h, i) -> {_PAIR})")))


def _of_trusted(rows: DataFrame, trusted: DataFrame) -> DataFrame:
    return rows.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi")


def _bucket_rows(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(start, buckets) for every distinct text of ``docs``; ``start`` tells texts that nobody trusts and the parts of the others apart.

    Only keys and bucket numbers are shuffled, two small numbers for each word; texts stay where they are.
    """
    key = row_key("text").alias("_text")
    good = _of_trusted(docs.select("doc_id", key), trusted).select("_text", F.lit(True).alias("trusted")).distinct()
    buckets = F.expr(f"transform(concat(_hashes, _ends), {_BUCKET})")
    texts = (_with_hashes(docs.select("text")).select(key, F.struct(F.expr(_PART).alias("part"), buckets.alias("buckets")).alias("_of"))
             .groupBy("_text").agg(F.first("_of").alias("_of")).join(good, "_text", "left"))
    # Part and bucket make one number, so that one count per number serves all models.
    start = F.when(F.col("trusted"), BUCKETS * (1 + F.col("_of.part"))).otherwise(0).cast("int")
    return texts.select(start.alias("start"), "_of.buckets")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket the log of its share in trusted text over its share in all ``docs``.

    ``trusted`` (doc_id) names the trusted documents of ``docs``, however many. Each
    distinct text counts once, however many copies it has. The
    corpus counts get one more per bucket, the trusted counts ``BUCKETS`` more in the corpus's shares, so
    that a small trusted set, or none, judges mildly. The first row comes from all trusted
    texts, the next from all but part 0 of ``PARTS``, and so on.
    """
    found = _bucket_rows(docs, trusted).select("start", F.explode("buckets").alias("bucket"))
    counts = np.zeros((PARTS + 1) * BUCKETS)
    for r in found.groupBy((F.col("start") + F.col("bucket")).alias("at")).count().collect():
        counts[r["at"]] = r["count"]
    counts = counts.reshape(PARTS + 1, BUCKETS)
    share = (counts.sum(axis=0) + 1) / (counts.sum() + BUCKETS)
    every = counts[1:].sum(axis=0)
    return np.array([np.log((known / share + BUCKETS) / (known.sum() + BUCKETS))
                     for known in (every, *(every - part for part in counts[1:]))])


def _with_mean_ratios(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` (text, _hashes, _ends, ...) with the mean log ratio per n-gram; null without words.

    ``log_ratio`` comes from all trusted texts and ``_unseen`` from those outside the row's own part. The
    weights come as a small table: written into the expression they would fill the driver with copies of the plan.
    """
    table = docs.sparkSession.createDataFrame([(part, [*weights[0].tolist(), *known.tolist()]) for part, known in enumerate(weights[1:])],
                                              "_of int, _weights array<double>")
    mean = lambda start: F.expr(f"aggregate(zip_with(_singles, _pairs, (a, b) -> _weights[{start} + a] + _weights[{start} + b]), "
                                "0D, (s, x) -> s + x) / (2 * nullif(size(_singles), 0))")
    return (docs.withColumns({"_part": F.expr(_PART), "_singles": F.expr(f"transform(_hashes, {_BUCKET})"),
                              "_pairs": F.expr(f"transform(_ends, {_BUCKET})")}).drop("text", "_hashes", "_ends")
            .join(F.broadcast(table), F.col("_part") == F.col("_of"))
            .withColumns({"log_ratio": mean(0), "_unseen": mean(BUCKETS)}).drop("_part", "_of", "_singles", "_pairs", "_weights"))


def usual_ratios(rated: DataFrame, trusted: DataFrame) -> DataFrame:
    """How good text rates, for each language of ``rated`` (doc_id, _text, _lang, n_words, _unseen) and for all: (every, _lang, middle, spread, noise).

    Every trusted text is rated by the counts of the other parts, like a text that nobody
    labelled. ``middle`` is the median log ratio and ``spread`` how far below it the lowest twentieth begins;
    ``noise`` is the same with every distance multiplied by the root of the text's number of words, as
    short texts vary more. Ratios are rounded, so that the exact quantiles need bounded memory for any number of texts. Languages with under ``FEWEST`` such texts are missing; the row with ``every`` is for them.
    """
    good = _of_trusted(rated.where(F.col("n_words") >= MIN_WORDS), trusted).select(
        "_lang", "_text", F.col("n_words").alias("n"), F.round("_unseen", 6).alias("ratio")).distinct().drop("_text")
    good = good.withColumn("every", F.lit(False)).union(good.withColumn("_lang", F.lit(None).cast("string")).withColumn("every", F.lit(True)))
    middles = (good.groupBy(F.col("_lang").alias("_of"), F.col("every").alias("_every"))
               .agg(F.count("*").alias("texts"), F.median("ratio").alias("middle")))
    below = F.col("middle") - F.col("ratio")
    return (good.join(F.broadcast(middles.where(F.col("texts") >= FEWEST)), F.col("_lang").eqNullSafe(F.col("_of")) & (F.col("every") == F.col("_every")))
            .groupBy("every", "_lang", "middle").agg(F.percentile(below, F.lit(0.95)).alias("spread"),
                                            F.percentile(F.round(below * F.sqrt("n"), 5), F.lit(0.95)).alias("noise")))


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_found``, the sorted starts of windows that occur twice or more in the text.

    Half windows come first: a text with a repeated window repeats at least ``WINDOW // 2 + 1`` of them. Most texts
    don't and skip the rest. In the others a key holds a window's hash and, in its low bits, the window's position, so that
    equal windows become neighbours; their words decide.
    """
    bits = "length(bin(size(_hashes)))"
    position = f"cast({{}} & (shiftleft(1L, {bits}) - 1) AS int)"
    same = (f"coalesce(shiftright(x, {bits}) = shiftright(get(_keys, {{0}}), {bits}) "
            f"AND slice(_words, {position.format('x')} + 1, {WINDOW}) = "
            f"slice(_words, {position.format('get(_keys, {0})')} + 1, {WINDOW}), false)")
    return (docs.withColumn("_halves", F.expr(f"CASE WHEN size(_hashes) > {WINDOW} THEN "
                                              "transform(_ends, (h, i) -> xxhash64(get(_ends, i - 2), h)) END"))
            .withColumn("_halves", F.expr(f"CASE WHEN size(_halves) - size(array_distinct(_halves)) > {WINDOW // 2} THEN _halves END"))
            .withColumns({"_words": F.when(F.col("_halves").isNotNull(), words(F.col("text"))), "_keys": F.expr(
                f"sort_array(transform(slice(_halves, {WINDOW}, size(_halves)), (h, i) -> shiftleft(xxhash64(_halves[i + 3], h), {bits}) | i))")})
            .drop("_halves")
            .withColumn("_found", F.expr(f"sort_array(transform(filter(_keys, (x, i) -> {same.format('i - 1')} OR {same.format('i + 1')}), "
                                         f"x -> {position.format('x')}))")).drop("_words", "_keys"))


def quality_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed (and working columns)."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    solid = functools.reduce(lambda text, space: F.replace(text, F.lit(space), F.lit("")), " \t\n\v\f\r", F.col("text"))
    return (_with_repeated_words(_with_hashes(docs)).withColumn("_lines", lines)
            .withColumns({"n_words": count(F.size("_hashes")),
                          "word_chars": count(F.length(solid)),
                          "n_symbols": count(F.regexp_count("text", F.lit(SYMBOLS))),
                          "n_dup_lines": F.when(F.col("_lines").isNull(), F.lit(0).cast("long"))
                          .otherwise(count(F.size("_lines") - F.size(F.array_distinct("_lines")))),
                          "n_repeat_words": count(F.expr(
                              f"aggregate(transform(_found, (p, i) -> least({WINDOW}, coalesce(get(_found, i + 1) - p, {WINDOW}))), "
                              "0, (s, n) -> s + n)"))}).drop("_lines", "_found")
            .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 30 * n_words")))


def judge(docs: DataFrame, trusted: DataFrame, language: str | None = None) -> DataFrame:
    """The verdict on every row of ``docs`` (doc_id, text): its counts, log_ratio and ``kept``.

    A document is kept unless a plain rule fails it (under 20 words, or more than
    30 % of its words in repeated windows of eight) or its mean log ratio
    per n-gram is lower than good text of its language gets (see ``usual_ratios``): more than ``SPREADS`` times the
    usual distance below the median. ``language`` names the
    column that tells languages apart; without it all documents are judged as one. So are those of languages
    with under ``FEWEST`` trusted texts. Null and empty texts have no
    words and are not kept. Repeated rows are judged alike. Where too few documents are trusted only the
    plain rules matter. Rows without a doc_id are judged too. The other columns of ``docs`` don't appear.
    """
    return _verdicts(docs, trusted, language, F.lit(None).cast("string")).drop("_key")


def _verdicts(docs: DataFrame, trusted: DataFrame, language: str | None, key: Column) -> DataFrame:
    """What ``judge`` returns, with ``key`` as the column _key."""
    docs = docs.select(key.alias("_key"), "doc_id", F.col("text").cast("string").alias("text"),
                       (F.col(language) if language else F.lit(None)).cast("string").alias("_lang"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = quality_counts(docs).select("_key", "doc_id", "_lang", row_key("text").alias("_text"), *counts, "text", "_hashes", "_ends")
    # Written down here, as the texts would otherwise be read again for the usual ratios and for the verdicts.
    rated = cut_lineage(_with_mean_ratios(rows, log_ratios(docs, trusted)))
    usual = cut_lineage(usual_ratios(rated, trusted))  # a row per language
    own = usual.where("NOT every").select(F.col("_lang").alias("_of"), "middle", "spread", "noise")
    every = usual.where("every").first()
    figure = lambda name: F.coalesce(name, F.lit(every[name] if every else None).cast("double"))
    least = figure("middle") - SPREADS * F.greatest(figure("spread"), figure("noise") / F.sqrt("n_words"))
    return rated.join(F.broadcast(own), F.col("_lang").eqNullSafe(F.col("_of")), "left").select(
        "_key", "doc_id", *counts, (~F.col("base_failed") & F.coalesce(F.col("log_ratio") >= least, F.lit(True))).alias("kept"), "log_ratio")


def keep_good(docs: DataFrame, trusted: DataFrame, language: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged. Rows that share a doc_id, or have none, are told apart by text and language."""
    columns = ["doc_id", "text", *([language] if language else [])]
    good = _verdicts(docs, trusted, language, row_key(*columns)).where("kept").select("_key").distinct()
    return matching_rows(docs, columns, good).select("_row.*")
