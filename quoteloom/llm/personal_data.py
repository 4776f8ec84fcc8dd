"""Finding personal data: fixed patterns first, then identifiers that stand in the same contexts.

Emails, network addresses, card numbers and phone numbers are found by
pattern and checked. They are the seeds. Every other identifier-like run (six
or more letters and digits, a digit among them) is a candidate. Lexical
patterns are the words around a value, whatever the value looks like (two
before it, two after it, or one on each side), and the word before it together
with its shape. So an account number that stands where emails and phone numbers
stand shares their patterns. Patterns and values form a graph: a pattern is
trusted as far as its values are, a value as far as its patterns are, and
seeds are trusted fully. After some rounds, candidates in trusted patterns are
reported too, as kind ``id``.

Positions count code points, ends are exclusive. Null and empty texts hold
nothing. Repeated rows of one id share their spans. Rows with candidates only
are shuffled, never whole texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.expressions import whole_text

# Each pattern starts only where no earlier start could match, so a long run is read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
BASE_KINDS = ("email", "ip", "card", "phone")
PATTERNS = dict(zip((*BASE_KINDS, "id"), (EMAIL, IP, CARD, PHONE, CANDIDATE), strict=True))
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

ROUNDS = 3
LEAST_CONFIDENCE = 0.8
LEAST_SEEDS = 3
CONTEXT_CHARS = 40


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: Column, value: Column) -> Column:
    n = F.length(digits(value))
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", n.between(13, 19) & F.call_function("luhn_check", digits(value)))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def mentions(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every match of every pattern: document, kind, start, end, value, its lexical patterns and validity.

    The text between matches gives positions; each match adds its own length and the gap before it.
    """
    text = whole_text()
    found = [F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pattern"),
                      F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("values")) for k, p in PATTERNS.items()]
    rows = (docs.select(id_col, text.alias("text")).where(text.rlike("[0-9@]"))
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumn("found", F.explode(F.array(*found))).where(F.size("found.values") > 0))
    rows = rows.withColumn("gaps", F.split("text", F.col("found.pattern"), -1))
    following = F.transform(F.slice("gaps", 2, F.size("found.values")), lambda gap: F.left(gap, F.lit(CONTEXT_CHARS)))
    pieces = rows.select(id_col, "_row", "found.kind", F.posexplode(F.arrays_zip(
        F.col("gaps").alias("gap"), F.col("found.values").alias("value"), following.alias("after"))).alias("nth", "piece")
    ).where(F.col("piece.value").isNotNull())
    patterns = lexical_patterns(
        F.col("piece.value"), F.right("piece.gap", F.lit(CONTEXT_CHARS)), F.col("piece.after"))
    cut = pieces.select(id_col, "_row", "kind", "nth", F.col("piece.value").alias("value"), patterns.alias("patterns"),
                        F.length("piece.gap").alias("gap"), F.length("piece.value").alias("length"))
    so_far = Window.partitionBy("_row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (cut.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .select(id_col, "kind", "start", "end", "value", "patterns", is_valid(F.col("kind"), F.col("value"))
                    .alias("valid")).distinct())


def free_candidates(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Candidates that overlap no valid base match of their document."""
    rows = found.where(F.col("valid")).withColumn("base", F.col("kind") != "id")
    # Both look back in their order: a frame up to the last row would be read anew for every row.
    forward = Window.partitionBy(id_col).orderBy("start", F.desc("base"), "end")
    backward = Window.partitionBy(id_col).orderBy(F.desc("start"), "base", F.desc("end"))
    earlier = (Window.unboundedPreceding, -1)
    before = F.max(F.when(F.col("base"), F.col("end"))).over(forward.rowsBetween(*earlier))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(backward.rowsBetween(*earlier))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return rows.withColumn("free", free).where(~F.col("base") & F.col("free")).drop("base", "free")


def lexical_patterns(value: Column, before: Column, after: Column) -> Column:
    """The patterns of a value between two pieces of text. The sign in front tells the views apart."""
    def words(text, pattern):
        return F.regexp_replace(F.lower(F.regexp_extract(text, pattern, 1)), r"[^\p{L}]+", " ")

    two_before = words(before, r"((?:\p{L}+[^\p{L}\p{N}]+)?\p{L}+)[^\p{L}\p{N}]*$")
    two_after = words(after, r"^[^\p{L}\p{N}]*(\p{L}+(?:[^\p{L}\p{N}]+\p{L}+)?)")
    one_before, one_after = F.substring_index(two_before, " ", -1), F.substring_index(two_after, " ", 1)
    context = F.lower(F.regexp_extract(before, r"(\p{L}+[^\p{L}\p{N}]*)$", 1))
    # Digits, letters and signs, with the length of short runs of digits.
    shape = reduce(lambda v, r: F.regexp_replace(v, *r), [("[0-9]", "9"), (r"\p{L}+", "a")], value)
    views = (F.when(context != "", F.concat(F.lit("="), context, F.lit(" "), shape)),
             F.when(two_before != "", F.concat(F.lit("<"), two_before)),
             F.when(two_after != "", F.concat(F.lit(">"), two_after)),
             F.when((one_before != "") & (one_after != ""), F.concat(F.lit("|"), one_before, F.lit(" _ "), one_after)))
    return F.filter(F.array(*views), lambda x: x.isNotNull())


def trusted_patterns(seeds: DataFrame, candidates: DataFrame, rounds: int = ROUNDS,
                     least_confidence: float = LEAST_CONFIDENCE, least_seeds: int = LEAST_SEEDS) -> DataFrame:
    """Patterns whose values are trusted, scored over the graph of patterns and distinct values."""
    edges = (seeds.select("pattern", "value", F.lit(1.0).alias("seed"))
             .unionByName(candidates.select("pattern", "value", F.lit(0.0).alias("seed")))
             .groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    edges = edges.withColumn("trust", F.col("seed"))
    for left in reversed(range(rounds)):
        # One more value that is not trusted keeps patterns of few values below certainty.
        patterns = edges.groupBy("pattern").agg(
            (F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("confidence"), F.sum("seed").alias("seeds"))
        if left:
            scored = edges.join(patterns, "pattern")
            doubt = F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6))))
            # The views of one mention say the same thing, so only patterns of one view add up.
            views = scored.groupBy("value", F.left("pattern", F.lit(1)).alias("view")).agg(doubt.alias("doubt"))
            values = views.groupBy("value").agg((1 - F.exp(F.min("doubt"))).alias("value_trust"))
            edges = edges.join(values, "value").withColumn(
                "trust", F.greatest("seed", F.when(F.col("value_trust") >= least_confidence, F.col("value_trust"))
                                    .otherwise(0.0))).drop("value_trust")
    return patterns.where((F.col("confidence") >= least_confidence) & (F.col("seeds") >= least_seeds))


def personal_data(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """All spans: document, kind, start, end and value; base kinds and discovered ``id`` spans."""
    found = mentions(docs, id_col).checkpoint()
    base = found.where(F.col("valid") & (F.col("kind") != "id"))
    columns = [id_col, "kind", "start", "end", "value"]
    candidates = free_candidates(found, id_col).select(*columns, F.explode("patterns").alias("pattern")).checkpoint()
    trusted = trusted_patterns(base.select("value", F.explode("patterns").alias("pattern")), candidates, **options)
    discovered = candidates.join(trusted.select("pattern"), "pattern", "left_semi").select(*columns).distinct()
    return base.select(*columns).unionByName(discovered)
