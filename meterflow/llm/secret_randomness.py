"""Secrets in texts, by their form and by the randomness of their characters.

Known forms are found by pattern.  Beyond these, every long token of letters and
digits goes through a battery of tests on the alphabet of its likely encoding:
are the symbols equally frequent (chi-squared), do high and low ones alternate as
often as chance makes them (runs), and does one tell something of the next
(serial correlation)?  Random tokens have evenly spread p-values; text and names
pile up near zero.

Which p-value is enough depends on the company a token keeps.  For each encoding
and length, all tokens of the corpus tell how many are truly random and so how
many of those above a threshold are not.  The lowest threshold with a tolerable
share of such false discoveries holds for the class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.binding import let
from meterflow.llm.columns import apart, match_spans, span_list, with_kind
from meterflow.llm.files import stored

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
#: Tokens that are tested: long ones with letters and digits.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
ALPHABETS = {
    "base16": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: A class never accepts p-values below the first number; the second is its share of false discoveries.
LEAST_P, FALSE_SHARE = 0.01, 0.1
#: Bins of p-values, and the p-value above which nearly all tokens are taken as random.
BINS, SURELY = 50, 0.5


def _encoding(token: Column) -> Column:
    return (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "base16").when(token.rlike("^[A-Z2-7]+$"), "base32")
            .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), "base36").otherwise("base64"))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * bounded * bounded * bounded))


def randomness(token: Column, encoding: Column) -> Column:
    """Joint p-value of the battery under the hypothesis that all symbols are drawn at random."""
    alphabet = F.coalesce(*[F.when(encoding == name, F.lit(symbols)) for name, symbols in ALPHABETS.items()])
    plain = (F.when(encoding.isin("base16", "base36"), F.lower(token))
             .when(encoding == "base64", F.translate(token, "-_", "+/")).otherwise(token))

    def battery(v: Column) -> Column:
        """``v``: places of the symbols in the alphabet, as shares from 0 to 1."""
        n = F.size(v).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        bins = F.when(n >= 40, 8).otherwise(4)
        counts = F.transform(F.sequence(F.lit(0), bins - 1), lambda b: F.size(F.filter(v, lambda x: F.floor(x * bins) == b)))
        chi = total(F.transform(counts, lambda c: (c - n / bins) * (c - n / bins) * bins / n))
        spread = 2 / (9 * (bins - 1))
        uniform = _upper_tail((F.pow(chi / (bins - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))

        high = F.size(F.filter(v, lambda x: x >= 0.5)).cast("double")
        pairs = F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1.0 + F.size(F.filter(pairs, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))
        expected = 1 + 2 * high * (n - high) / n
        deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        alternate = 2 * _upper_tail(F.abs(runs - expected) / deviation)

        def serial(mean: Column) -> Column:
            varied = total(F.transform(v, lambda x: (x - mean) * (x - mean)))
            together = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)))
            return 2 * _upper_tail(F.abs(together / F.greatest(varied, F.lit(1e-9)) + 1 / n) * F.sqrt(n))

        least = F.least(uniform, alternate, let(total(v) / n, serial), F.lit(1.0))
        return 1 - F.pow(1 - least, F.lit(3))

    places = F.transform(F.split(plain, ""), lambda c: (F.instr(alphabet, c) - 0.5) / F.length(alphabet))
    return let(places, battery)


def _length_class(size: Column) -> Column:
    """Lengths are told apart by doubling, in steps of a half; 16 to 19 characters are the first class."""
    return F.floor(2 * F.log2(size / 20.0)).cast("int")


def thresholds(tokens: DataFrame) -> dict[tuple[str, int], float]:
    """Least accepted p-value by encoding and length class, from ``tokens`` (encoding, length_class, p)."""
    kind = Window.partitionBy("encoding", "length_class")
    bins = tokens.groupBy("encoding", "length_class", F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).alias("bin")).agg(
        F.count("*").alias("n"))
    above = F.sum("n").over(kind.orderBy(F.desc("bin")))
    surely = (F.sum(F.when(F.col("bin") >= SURELY * BINS, F.col("n")).otherwise(0)).over(kind) + 1) / (1 - SURELY)
    rows = (bins.select("encoding", "length_class", "bin", above.alias("above"), surely.alias("random"))
            .where(F.col("above") - F.col("random") * (1 - F.col("bin") / BINS) <= FALSE_SHARE * F.col("above"))
            .groupBy("encoding", "length_class").agg(F.min("bin").alias("bin")).collect())
    return {(r["encoding"], r["length_class"]): max(LEAST_P, r["bin"] / BINS) for r in rows}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text).

    Returns doc_id, the numbers n_assign, n_access and n_hex of known forms, the
    digest ``base_sha256`` of their spans, and ``spans`` with the random tokens
    outside of them as well.  Null and empty texts have none.
    """
    text = F.col("text")
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    # a cheap search first: most texts have no mark of an assignment or an access key
    assign = F.when(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), F.filter(
        match_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12)).otherwise(none)
    access = F.when(F.contains(text, F.lit("AKIA")), match_spans(text, ACCESS)).otherwise(none)
    tested = F.filter(match_spans(text, TOKEN), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    found = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select(
        "doc_id", assign.alias("assign"), access.alias("access"), match_spans(text, HEX).alias("hex"),
        F.transform(tested, lambda s: let(_encoding(s["value"]), lambda e: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), e.alias("encoding"),
            _length_class(s["end"] - s["start"]).alias("length_class"), randomness(s["value"], e).alias("p")))).alias("tokens"))
    found = stored(found, "secret-spans")
    # one number for each encoding and length class
    least = thresholds(found.select(F.explode("tokens").alias("t")).select("t.*"))
    accepted = lambda t: F.coalesce(*[F.when((t["encoding"] == e) & (t["length_class"] == c), F.lit(p))
                                      for (e, c), p in sorted(least.items())], F.lit(math.inf)) <= t["p"]
    base = F.concat(*[with_kind(F.col(k), KINDS, k) for k in KINDS[:3]])
    found = found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]], base.alias("base"), "tokens")
    random = apart(F.filter("tokens", accepted), F.col("base"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.concat("base", with_kind(random, KINDS, "random"))).alias("spans"))


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
