"""Personal data in texts: plain patterns, and the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers follow patterns. What they
protect can also leak through other words: a name that stands next to one address again and again
tells whose it is. The corpus shows how much: the mutual information between a
term and an entity, as a share of the entity's own information, is the term's disclosure. In texts with
that entity, terms above one threshold are generalised and those above a higher one removed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymstar.llm.common import WORD, cut_lineage, scratch_folder, words
from gymstar.sources.publish import write_part

KINDS = ("email", "ip", "card", "phone")
GENERALISE, REMOVE = 0.6, 0.9  # disclosure from which a term is generalised, or removed
NEAR = 10  # words on either side of an entity that may tell about it
MIN_CONTEXTS = 3
LONGEST_TERM = 100  # longer words are no terms
ROWS_AT_ONCE = 200

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
TOKEN = re.compile(WORD)
MARKS = ".,;:!?\"'()[]{}<>*_~`|/\\#$%&+=-"  # around a term, not part of it

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
NEAR_TYPE = pa.list_(pa.struct([("entity", pa.string()), ("word", pa.string()), ("context", pa.int64())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses; every sign is looked at a fixed number of times, however long a word is."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def valid_ip(found: str) -> bool:
    return all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in found.split(".")))


def valid_card(found: str) -> bool:
    """13 to 19 digits with a right check digit."""
    digits = [int(d) for d in DIGITS.findall(found[:40])]
    if len(found) > 40 or not 13 <= len(digits) <= 19:
        return False
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid_phone(found: str) -> bool:
    return 9 <= len(DIGITS.findall(found)) <= 15


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data that follows a pattern, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    for kind, pattern, valid in (("ip", IP, valid_ip), ("card", CARD, valid_card), ("phone", PHONE, valid_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def term(word: Column) -> Column:
    """A word as it is compared: lower case, without marks around it."""
    return F.lower(F.btrim(word, F.lit(MARKS)))


def surroundings(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str | None, int]]:
    """(entity, word, hash of the words beside it), once for each entity and each word near it; a null word stands for the entity itself."""
    if not spans:
        return []
    tokens = [m.span() for m in TOKEN.finditer(text)]
    starts = [start for start, _ in tokens]
    places = [(text[start:end], bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1) for _, start, end in spans]
    personal = {i for _, first, last in places for i in range(first, last + 1)}
    word = lambda i: text[slice(*tokens[i])] if 0 <= i < len(tokens) else ""
    found = {(entity, None): 0 for entity, _, _ in places}
    for entity, first, last in places:
        for i in (*range(max(0, first - NEAR), first), *range(last + 1, min(len(tokens), last + 1 + NEAR))):
            if i not in personal and len(word(i)) <= LONGEST_TERM:
                found.setdefault((entity, word(i)), xxhash.xxh64_intdigest(f"{word(i - 1)} {word(i + 1)}".encode("utf-8", "replace")) >> 1)
    return [(*pair, context) for pair, context in found.items()]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE)


def _patterns(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans, near) for every row: what follows a pattern, and the words around it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts = [t or "" for t in part.column(2).to_pylist()]
            spans = [entities(t) for t in texts]
            near = [surroundings(t, s) for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([[dict(zip(("kind", "start", "end"), x)) for x in s] for s in spans], SPAN_TYPE),
                 pa.array([[dict(zip(("entity", "word", "context"), x)) for x in n] for n in near], NEAR_TYPE)],
                ["doc_id", "text_key", "spans", "near"])
    return docs.select("doc_id", "text_key", "text").mapInArrow(
        run, f"doc_id long, text_key string, spans {SPANS}, near array<struct<entity:string,word:string,context:bigint>>")


def revealing_terms(docs: DataFrame, near: DataFrame, folder: str) -> DataFrame:
    """(entity, term, disclosure) of the terms that tell enough about an entity to be generalised.

    ``near`` (entity, word, context) has a row for each document, entity and word. Counts are of
    documents. A term must stand near the entity between differing words at least ``MIN_CONTEXTS`` times, and
    in half of all cases: the copies of one text are no evidence. Possible terms are written
    to ``folder``, so that Spark knows their size and need not shuffle all words to find them.
    """
    together = (near.groupBy("entity", term(F.col("word")).alias("term"), "context").agg(F.count("*").alias("n"))
                .groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("contexts")))
    together = write_part(together.where(f"term IS NULL OR term != '' AND contexts >= {MIN_CONTEXTS} AND 2 * contexts >= both"), folder)
    with_entity = together.where("term IS NULL").select("entity", F.col("both").alias("with_entity"))
    together = together.where("term IS NOT NULL").select("entity", "term", "both")
    every = docs.select(F.explode(F.array_distinct(F.transform(words(F.col("text")), term))).alias("term"))
    with_term = every.join(together.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("with_term"))
    total = float(docs.count())
    # Mutual information log(both * total / (with_term * with_entity)) over the entity's own, log(total / with_entity).
    told = 1 + F.try_divide(F.ln(F.least(F.lit(1.0), F.col("both") / F.col("with_term"))), F.ln(F.lit(total) / F.col("with_entity")))
    return (together.join(with_entity, "entity").join(with_term, "term")
            .select("entity", "term", told.alias("disclosure")).where(F.col("disclosure") >= GENERALISE))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(text_key, found) once for each text that has ``terms`` (text_key, terms as a map to kinds): their spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found = []
            for text, places in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                tokens = [m.span() for m in TOKEN.finditer(text)]
                spans = []
                for place in places:
                    start, end = tokens[place["place"]]
                    word = text[start:end]
                    start += len(word) - len(word.lstrip(MARKS))
                    spans.append({"kind": place["kind"], "start": start, "end": start + len(word.strip(MARKS))})
                found.append(spans)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, SPAN_TYPE)], ["text_key", "found"])

    places = F.expr("filter(transform(_terms, (t, i) -> struct(terms[t] AS kind, i AS place)), x -> x.kind IS NOT NULL)")
    texts = docs.join(terms, "text_key").withColumn("_terms", F.transform(words(F.col("text")), term))
    found = texts.select("text_key", "text", places.alias("places")).mapInArrow(run, f"text_key string, found {SPANS}")
    return found.groupBy("text_key").agg(F.first("found").alias("found"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    key = F.concat(F.hex(F.xxhash64(text)), F.hex(F.xxhash64(F.lit(1), text)))
    return docs.withColumn("text", text).withColumn("text_key", key)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` (kind, start, end in characters) lists e-mail addresses, IP addresses, cards and phone numbers, then
    terms to generalise and terms to remove, each kind from the left. Terms count in texts that hold the entity they
    tell about. Null and empty texts have none. Repeated rows get equal results. ``text_key``
    stands for the text. Other columns don't appear.
    """
    docs = _keyed(docs.select(F.col("doc_id").cast("long"), "text"))
    found = cut_lineage(_patterns(docs))
    near = found.select("text_key", F.explode("near").alias("near")).select("text_key", "near.*")
    with scratch_folder(docs.sparkSession) as folder:
        revealing = write_part(revealing_terms(docs, near.drop("text_key"), folder), folder)
        kind = F.when(F.max("disclosure") >= REMOVE, "remove").otherwise("generalise")
        terms = (near.where("word IS NULL").select("text_key", "entity").distinct().join(revealing, "entity")
                 .groupBy("text_key", "term").agg(kind.alias("kind"))
                 .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("terms")))
        more = cut_lineage(_occurrences(docs, write_part(terms, folder)).withColumnRenamed("text_key", "_key"))
    extra = lambda k: F.filter("found", lambda s: s["kind"] == k)
    personal = lambda s: F.exists("spans", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))
    added = F.filter(F.concat(extra("generalise"), extra("remove")), lambda s: ~personal(s))
    return (found.join(more, F.col("text_key") == F.col("_key"), "left")
            .select("doc_id", "text_key", F.when(F.col("found").isNull(), F.col("spans")).otherwise(F.concat("spans", added)).alias("spans")))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with a mark such as [EMAIL] in place of personal data, [TERM] for generalised terms and nothing for removed ones."""
    found = find_personal_data(docs).where("size(spans) > 0").groupBy(F.col("text_key").alias("_key")).agg(F.first("spans").alias("_spans"))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is not None and text is not None:
                pieces, done = [], 0
                for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                    if s["end"] > done:
                        mark = {"generalise": "[TERM]", "remove": ""}.get(s["kind"], f"[{s['kind'].upper()}]")
                        pieces += [text[done:max(done, s["start"])], mark]
                        done = s["end"]
                text = "".join([*pieces, text[done:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    return (_keyed(docs).join(found, F.col("text_key") == F.col("_key"), "left")
            .withColumn("text", cleaned("text", "_spans")).select(*docs.columns))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Numbers and places of the personal data in every row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``spans`` lists all places as kind:start:end, joined by commas; base_sha256 is the digest of those that follow patterns.
    """
    found = find_personal_data(docs)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterns = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *map(number, KINDS), F.sha2(text(patterns), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
