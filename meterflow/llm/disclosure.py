"""Personal data in texts, and the words around it that give it away.

Mail addresses, network addresses, card and phone numbers are found by their
form.  Hiding them is not enough where other words always come with one and the
same value.  How much a word tells of a value is measured over the corpus: their
pointwise mutual information, as a share of the value's own information.  Words
above a first threshold are replaced by a general word, above a second one they
are removed, wherever they stand in any text.  A word counts only if it accompanies the value in several different
texts, so copies of one text are no evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.binding import let
from meterflow.llm.columns import apart, match_spans, scan, span_list, with_kind, with_text
from meterflow.llm.files import stored

KINDS = ["email", "ip", "card", "phone", "term"]
# A match may begin at the start of a run of its characters, or where the last match ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words that can give a value away: letters only, four or more.
TERM = r"\p{L}{4,}"
#: Characters on either side of a value in which words are evidence, as its company.
REACH = 60
#: Least number of different texts.
LEAST_TEXTS = 3
#: Shares of a value's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Spans whose stretch of text is cut out at once before they are replaced.
TOGETHER = 256
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[WORD]", "removed": ""}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(
        F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of values by kind, found by form alone."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    size = lambda s: F.length(_digits(s["value"]))
    byte = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    small = lambda part: byte(part) & (F.regexp_replace(part, "^0+(?=.)", "").substr(1, 3).cast("int") <= 255)
    return {
        "email": F.when(F.contains(text, F.lit("@")), match_spans(text, EMAIL)).otherwise(none),
        "ip": F.filter(match_spans(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), small)),
        "card": F.filter(match_spans(text, CARD),
                         lambda s: size(s).between(14, 19) & _passes_luhn(_digits(s["value"]))),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            match_spans(text, PHONE), lambda s: size(s).between(10, 15))).otherwise(none),
    }


def _company(text: Column, spans: Column, kind: str) -> Column:
    """The words around each value."""
    def side(piece: Column, first: Column, length: Column) -> Column:
        words = match_spans(F.substr(piece, first + 1, length), TERM)
        # words at the cut may be parts of longer ones
        whole = F.filter(words, lambda w: ((w["start"] > 0) | (first == 0)) & (w["end"] < length))
        return F.transform(whole, lambda w: F.lower(w["value"]))

    def around(piece: Column, offset: Column, span: Column) -> Column:
        value = F.lower(span["value"]) if kind == "email" else _digits(span["value"])
        begin = F.greatest(span["start"] - offset - REACH, F.lit(0))
        words = F.concat(side(piece, begin, span["start"] - offset - begin), side(piece, span["end"] - offset, F.lit(REACH)))
        return F.transform(words, lambda w: F.struct(F.concat(F.lit(kind + ":"), value).alias("value"), w.alias("term")))

    # one character more, so that only the start of the text counts as the start of a piece
    return F.flatten(with_text(text, spans, REACH + 1, around))


def _words(text: Column) -> Column:
    """The different words of ``text``, as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def _telling_words(company: DataFrame, texts: DataFrame) -> DataFrame:
    """``term`` of words that disclose a value, with the ``share`` of its information, the largest one of all values."""
    by_text = company.groupBy("value", "term", "text_key").agg(F.count("*").alias("n"))
    pairs = stored(by_text.groupBy("value", "term").agg(F.sum("n").alias("together"), F.count("*").alias("k"))
                   .where(F.col("k") >= LEAST_TEXTS), "value-words")
    values = company.select("row", "value").distinct().groupBy("value").agg(F.count("*").alias("n_value"))
    spoken = texts.select(F.explode(F.array_distinct(F.transform(_words(F.col("text")), F.lower))).alias("term"))
    # counted before the join, which then has one row for each word and not for each of its texts
    words = spoken.groupBy("term").agg(F.count("*").alias("n_term")).join(pairs.select("term").distinct(), "term")
    total = texts.count()
    own = F.log2(total / F.col("n_value"))
    shared = F.log2(F.col("together") * total / (F.col("n_value") * F.col("n_term")))
    return (pairs.join(values, "value").join(words, "term").withColumn("share", F.when(own > 0, shared / own).otherwise(0.0))
            .where(F.col("share") >= GENERALISE).groupBy("term").agg(F.max("share").alias("share")))


def _occurrences(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """``terms``, the spans of all ``telling`` words (term, share), for each doc_id and text_key of ``texts`` that has some."""
    spoken = texts.select("doc_id", "text_key", F.explode(_words(F.col("text"))).alias("word"))
    held = (spoken.join(telling, F.lower("word") == F.col("term")).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("word", "share")).alias("held")).withColumnsRenamed({"doc_id": "id", "text_key": "key"}))
    # texts that hold telling words grow with the corpus, so they are never to be sent to every executor
    found = texts.join(held.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    whole = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("held.word", "|"), F.lit(r")(?!\p{L})"))
    return found.select("id", "key", let(F.map_from_entries("held"), lambda shares: F.transform(
        match_spans(F.col("text"), whole), lambda w: F.struct(
            w["start"].alias("start"), w["end"].alias("end"), F.element_at(shares, w["value"]).alias("share")))).alias("terms")
        ).dropDuplicates(["id", "key"])  # repeated rows have the same spans


def find_personal(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, arrays of spans by kind, and ``terms``: the words that give values away.

    ``text_key`` is the hash of the text.  Null and empty texts have no spans.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    text = F.col("text")
    found = texts.select(
        "doc_id", "text_key", "text", *[s.alias(k) for k, s in base_spans(text).items()])
    some = F.size("email") + F.size("ip") + F.size("card") + F.size("phone") > 0
    company = F.array_distinct(F.concat(*[_company(text, F.col(k), k) for k in KINDS[:4]]))
    found = stored(found.withColumn("company", F.when(some, company)).drop("text")
                   .withColumn("row", F.monotonically_increasing_id()), "personal-spans")
    words = found.select("row", "text_key", F.explode("company").alias("c")).select("row", "text_key", "c.*")
    terms = _occurrences(texts, stored(_telling_words(words, texts), "telling-words"))
    none = F.array().cast("array<struct<start:int,end:int,share:double>>")
    base = F.concat(*[F.transform(F.col(k), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for k in KINDS[:4]])
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return found.drop("company", "row").join(terms, same, "left").drop("id", "key").withColumn(
        "terms", apart(F.coalesce("terms", none), base))


def report_personal(docs: DataFrame) -> DataFrame:
    """Counts of the values by kind, the digest of their spans, and all spans as text, for each row of ``docs``."""
    base = F.concat(*[with_kind(F.col(k), KINDS, k) for k in KINDS[:4]])
    return find_personal(docs).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:4]], F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.concat(base, with_kind(F.col("terms"), KINDS, "term"))).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with values replaced by the name of their kind, and telling words generalised or removed.

    Where values overlap, the first one names the whole stretch.  Rows and all
    other columns stay as they are; null texts stay null.
    """
    named = lambda k: F.transform(F.col(k), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(PLACEHOLDERS[k]).alias("by")))
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(
        t["share"] >= REMOVE, PLACEHOLDERS["removed"]).otherwise(PLACEHOLDERS["general"]).alias("by")))
    spans = find_personal(docs).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
        F.sort_array(F.concat(*[named(k) for k in KINDS[:4]], terms)).alias("__spans")).where("size(__spans) > 0")
    spans = spans.dropDuplicates(["__id", "__key"])  # repeated rows have the same spans
    text = F.col("text")

    def replaced(spans: Column) -> Column:
        # each span with the end of all spans before it
        far = scan(spans, F.lit(0), lambda at, span: F.greatest(at, span["end"]))
        steps = F.zip_with(spans, F.concat(F.array(F.lit(0)), far), lambda span, at: F.struct(span.alias("span"), at.alias("at")))
        return let(F.slice(steps, F.lit(1), F.size(spans)), lambda s: F.concat(F.array_join(F.transform(
            F.sequence(F.lit(1), F.size(s), F.lit(TOGETHER)), lambda first: let(F.slice(s, first, F.lit(TOGETHER)), part)), ""),
            F.substr(text, F.array_max(F.transform(spans, lambda x: x["end"])) + 1)))

    def part(steps: Column) -> Column:
        """The text from the first of ``steps`` to the last one; a place in a text is found by counting from its start."""
        first = F.get(steps, F.lit(0))["at"]
        last = F.element_at(steps, -1)
        return let(F.substr(text, first + 1, F.greatest(last["at"], last["span"]["end"]) - first), lambda own: F.array_join(
            F.transform(steps, lambda s: F.when(s["span"]["start"] >= s["at"], F.concat(F.substr(
                own, s["at"] - first + 1, s["span"]["start"] - s["at"]), s["span"]["by"])).otherwise("")), ""))

    clean = let(F.col("__spans"), replaced)
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("__key")), "left")
    return joined.select(*[F.when(F.col("__spans").isNull(), text).otherwise(clean).alias("text") if c == "text" else docs[c]
                           for c in docs.columns])


def report_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return report_personal(spark.read.parquet(f"{source_dir}/documents.parquet"))
