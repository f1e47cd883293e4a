"""Find secrets in texts: assigned credentials, access keys, long hex values and random-looking tokens.

Fixed patterns find the first three.  For the fourth, every long token that mixes letters and
digits is tested for randomness over the alphabet of its likely encoding: chi-squared uniformity,
runs above and below the alphabet's middle, and serial correlation.  A small p-value speaks against
a random value.  Within each length class the Benjamini-Hochberg rule picks the p-value below which
tokens are dismissed, so that at most ``FALSE_DISMISSALS`` of the dismissed are truly random; what
remains is reported.  Short tokens, on which the tests have little power, get their own threshold.

All work is done by built-in functions.  NULL and empty texts hold no secrets.  Positions count
code points, ends are exclusive.  Documents that share an id, or have none, are reported as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in reporting order, with the pattern of each.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
    "random": r"[A-Za-z0-9+/_-]{24,}",
}
KINDS = list(PATTERNS)
MIN_LENGTH = {"assign": 8, "access": 16, "hex": 32}
FALSE_DISMISSALS = 0.05
MASK = "[secret]"

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings, the narrowest first: the pattern of a whole token and the alphabet.
ENCODINGS = (
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", _UPPER + "234567"),
    ("^[0-9a-z]+$", _DIGITS + _LOWER),
    ("^[0-9A-Z]+$", _DIGITS + _UPPER),
    ("^[0-9A-Za-z]+$", _DIGITS + _UPPER + _LOWER),
    (".", _DIGITS + _UPPER + _LOWER + "+/"),
)
_SCALE = 10  # p-value classes per power of ten
_MOST = 30 * _SCALE


def _by_encoding(token: Column, value) -> Column:
    out = F.lit(None)
    for pattern, alphabet in reversed(ENCODINGS):
        out = F.when(token.rlike(pattern), value(alphabet)).otherwise(out)
    return out


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, by a logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """P-value of the hypothesis that ``token`` was drawn at random from its encoding's alphabet."""
    token = F.translate(token, "-_", "+/")
    n = F.length(token).cast("double")
    size = _by_encoding(token, lambda a: F.lit(float(len(a))))
    alphabet = _by_encoding(token, F.lit)

    letters = F.split(F.lit(ENCODINGS[-1][1]), "")
    squares = F.aggregate(letters, F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), 2))
    uniform = _upper_tail((size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n))

    halves = _by_encoding(
        token, lambda a: F.translate(token, a, "0" * (len(a) // 2) + "1" * (len(a) - len(a) // 2))
    )
    high = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    mixed = 2 * high * (n - high)
    runs = F.length(F.regexp_replace(halves, "0+|1+", "x"))
    spread = F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9)))
    even = 2 * _upper_tail(F.abs((runs - mixed / n - 1) / spread))

    middle, variance = (size + 1) / 2, (size * size - 1) / 12
    start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("products"))

    def step(state: Column, letter: Column) -> Column:
        value = F.position(letter, alphabet) - middle
        return F.struct(value.alias("last"), (state["products"] + state["last"] * value).alias("products"))

    products = F.aggregate(F.split(token, ""), start, step, lambda state: state["products"])
    serial = 2 * _upper_tail(F.abs(products / (variance * F.sqrt(n - 1))))
    return F.least(F.lit(1.0), 3 * F.least(uniform, even, serial))


def _mixed(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def _length_class(token: Column) -> Column:
    return F.least(F.length(token) / 8, F.lit(16)).cast("int")


def _evidence(token: Column) -> Column:
    """How small the p-value is, in classes; the largest stands for all smaller values."""
    return F.least(F.floor(-F.log10(F.greatest(randomness(token), F.lit(1e-300))) * _SCALE), F.lit(_MOST)).cast("int")


def dismissal_thresholds(docs: DataFrame) -> dict[int, int]:
    """Per length class, the evidence from which a token is dismissed as not random.

    Tokens are counted by length class and evidence, at most 17 times 301 counts.
    """
    token = F.explode(F.regexp_extract_all("text", F.lit(PATTERNS["random"]), F.lit(0)))
    counts = (
        docs.where(_present(F.col("text"), "random"))
        .select(token.alias("token"))
        .where(_mixed(F.col("token")))
        .groupBy(_length_class(F.col("token")).alias("length"), _evidence(F.col("token")).alias("evidence"))
        .count()
    )
    same = Window.partitionBy("length")
    ranked = counts.withColumns(
        {
            "rank": F.sum("count").over(same.orderBy(F.desc("evidence"))),
            "tokens": F.sum("count").over(same),
        }
    )
    small = F.pow(F.lit(10.0), -F.col("evidence") / _SCALE) <= FALSE_DISMISSALS * F.col("rank") / F.col("tokens")
    return {r[0]: r[1] for r in ranked.where(small).groupBy("length").agg(F.min("evidence")).collect()}


def _kept(kind: str, match: Column, thresholds: dict[int, int]) -> Column:
    """Whether a match of a kind's pattern is reported."""
    if kind == "assign":
        return F.length(F.regexp_extract(match, PATTERNS[kind], 2)) >= MIN_LENGTH[kind]
    if kind != "random":
        return F.length(match) >= MIN_LENGTH[kind]
    limit = F.lit(_MOST + 1)
    for length, evidence in thresholds.items():
        limit = F.when(_length_class(match) == length, F.lit(evidence)).otherwise(limit)
    return F.when(_mixed(match), _evidence(match) < limit).otherwise(F.lit(False))


def _present(text: Column, kind: str) -> Column:
    """Whether a text is worth taking apart: cheap signs first, then the pattern."""
    if kind == "hex":
        return text.rlike(f"[0-9a-f]{{{MIN_LENGTH[kind]},}}")
    if kind == "assign":
        return (text.contains("=") | text.contains(":")) & text.rlike(PATTERNS[kind])
    if kind == "random":
        return text.rlike("[0-9]") & text.rlike(PATTERNS[kind])
    return text.rlike(PATTERNS[kind])


def _pieces(text: Column, kind: str, combine) -> Column:
    """``combine(gap, match)`` for every match of a kind's pattern and the text before it.

    The text after the last match comes last, with a NULL match.
    """
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.zip_with(F.split(text, PATTERNS[kind], -1), matches, combine)


def _located(kind: int):
    return lambda gap, match: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match"))


def _masked(kind: str, thresholds: dict[int, int]):
    def combine(gap: Column, match: Column) -> Column:
        return F.concat(gap, F.coalesce(F.when(_kept(kind, match, thresholds), F.lit(MASK)).otherwise(match), F.lit("")))

    return combine


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document and secret: doc_id, kind (its place in ``KINDS``), start, end.

    A document without secrets has one row whose other columns are NULL.
    """
    thresholds = dismissal_thresholds(docs)
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:int,gap:int,match:string>>")
    found = []
    for k, kind in enumerate(KINDS):
        found.append(F.when(_present(text, kind), _pieces(text, kind, _located(k))).otherwise(none))
    order = Window.partitionBy("doc_id", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("match")).over(order)
    placed = (
        docs.select("doc_id", F.posexplode_outer(F.concat(*found)).alias("pos", "piece"))
        .select("doc_id", "pos", "piece.*")
        .where(F.col("kind").isNull() | F.col("match").isNotNull() | (F.col("pos") == 0))
        .repartition("doc_id")
        .withColumn("end", end.cast("bigint"))
        .withColumn("start", F.col("end") - F.length("match"))
    )
    kept = F.lit(False)
    for k, kind in enumerate(KINDS):
        kept = F.when(F.col("kind") == k, _kept(kind, F.col("match"), thresholds)).otherwise(kept)
    secret = F.coalesce(F.col("match").isNotNull() & kept, F.lit(False))
    return placed.select(
        "doc_id", *(F.when(secret, F.col(c)).alias(c) for c in ("kind", "start", "end"))
    )


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and the places of all secrets, per document."""
    spot = F.struct("start", "kind", "end")
    found = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), spot))).alias("spots"))
    )
    names = F.array(*map(F.lit, KINDS))

    def listed(spots: Column) -> Column:
        return F.array_join(F.transform(spots, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("spots", lambda s: s["kind"] == k)).cast("bigint")

    base = F.filter("spots", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spots")).alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Documents with every secret replaced by ``MASK``; other columns and NULL texts stay."""
    thresholds = dismissal_thresholds(docs)
    text = F.col("text")
    for kind in KINDS:
        masked = F.array_join(_pieces(text, kind, _masked(kind, thresholds)), "")
        docs = docs.withColumn("text", F.when(_present(text, kind), masked).otherwise(text))
    return docs
