"""Replace personal data in texts by surrogates of the same kind, script and format.

E-mail addresses, telephone, card and identity numbers, IP addresses and names after a title are
found by pattern.  A surrogate is a keyed permutation of the original: letters become letters of
the same case, script and sound (vowels stay vowels), digits become digits, everything else stays.
Titles and a name's last letter are kept, and with them the gender they show.  IP addresses stay
valid, and a card number passes its checksum exactly if the original did.

A name is replaced word by word, and its words also where the same document has them without a title.
Equal originals get equal surrogates everywhere, and different originals different ones, because a
permutation never maps two values to one.  A surrogate that is itself an original somewhere in the
corpus is permuted again until it is not, which keeps both properties.

All work is done by built-in functions.  NULL texts stay NULL.  Documents that share an id, or have
none, are rewritten each by its own text.
"""

from __future__ import annotations

import sys
import unicodedata
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerworks.llm.lineage import checkpointed

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_TITLE = "(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Mlle|Sra?|Señora?|Г-н|Г-жа)"
#: Kinds in order of precedence, with the pattern of each.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    "card": r"(?<![\p{L}\d])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\p{L}\d])",
    "phone": r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\d)|(?<![\p{L}\d])\+\d{8,15}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"\b{_TITLE}\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
#: A word that can be a name's; it is one where the document also has it after a title.
BARE = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+(?![\p{L}\p{N}])"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Sets of characters that replace each other.
CLASSES = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "άέήίόύώ", "ΆΈΉΊΌΎΏ",
)
_ALL = "".join(CLASSES)
_FIRST = [sum(map(len, CLASSES[:i])) for i, c in enumerate(CLASSES) for _ in c]
_SIZE = [len(c) for c in CLASSES for _ in c]
_ROUNDS = 4


def _other_classes() -> tuple[str, list[tuple[int, int]]]:
    """Letters and digits outside ``CLASSES`` by script and case, parted by spaces, and long runs of one script as ranges."""
    kind = lambda c: (unicodedata.name(chr(c), "?").split()[0].split("-")[0], unicodedata.category(chr(c)))
    codes = [c for c in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "LN" and chr(c) not in _ALL]
    ranges, classes = [], {}
    for _, run in groupby(enumerate(codes), key=lambda x: (x[1] - x[0], kind(x[1]))):
        run = [c for _, c in run]
        if len(run) >= 1000:
            ranges.append((run[0], len(run)))
        else:
            classes.setdefault(kind(run[0]), []).extend(map(chr, run))
    # A letter alone in its class would stay as it is; such letters replace each other.
    alone = [c[0] for c in classes.values() if len(c) == 1]
    return " ".join(["".join(c) for c in classes.values() if len(c) > 1] + ["".join(alone)]), ranges


_OTHERS, _RANGES = _other_classes()


def _shifted(text: Column, by: Column) -> Column:
    """Each character moved within its class, by an amount that depends on ``by`` and its place."""
    first, size = F.array(*map(F.lit, _FIRST)), F.array(*map(F.lit, _SIZE))

    def move(letter: Column, place: Column) -> Column:
        at = F.position(letter, F.lit(_ALL)) - 1
        start = F.get(first, at)
        step = F.pmod(F.xxhash64(by, place), F.lit(1 << 20))
        moved = start + F.pmod(at - start + step, F.get(size, at))
        out = F.when(at >= 0, F.substring(F.lit(_ALL), moved.cast("int") + 1, F.lit(1))).when(F.ascii(letter) < 128, letter)
        for low, count in _RANGES:
            code = F.lit(low) + F.pmod(F.ascii(letter) - low + step, F.lit(count))
            other = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
            out = out.when(F.ascii(letter).between(low, low + count - 1), other)
        beside = lambda side: F.call_function("substring_index", F.lit(_OTHERS), letter, F.lit(side))
        before = F.substring_index(beside(1), " ", -1)
        own = F.concat(before, letter, F.substring_index(beside(-1), " ", 1))
        turned = F.substring(own, F.pmod(F.length(before) + step, F.length(own)).cast("int") + 1, F.lit(1))
        return out.when(F.contains(F.lit(_OTHERS), letter), turned).otherwise(letter)

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permuted(text: Column, key: str) -> Column:
    """A keyed permutation of texts that keeps the class of every character.

    Both halves are shifted in turn by what the other half holds, which can be undone step by step.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    state = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(s: Column, k: Column) -> Column:
        return F.struct(s["b"].alias("a"), _shifted(s["a"], F.xxhash64(F.lit(key), k, s["b"])).alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), state, turn, lambda s: F.concat(s["a"], s["b"]))


def _letters_and_last(word: Column, key: str) -> Column:
    return F.concat(permuted(F.substring(word, F.lit(1), F.length(word) - 1), key), F.right(word, F.lit(1)))


def _email(text: Column, key: str) -> Column:
    local, site = F.substring_index(text, "@", 1), F.substring_index(text, "@", -1)
    top = F.substring_index(site, ".", -1)
    return F.concat(permuted(local, key), F.lit("@"), permuted(F.regexp_replace(site, r"\.[^.]+$", ""), key), F.lit("."), top)


def _ip(text: Column, key: str) -> Column:
    part = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    state = F.struct((F.get(part, 0) * 256 + F.get(part, 1)).alias("a"), (F.get(part, 2) * 256 + F.get(part, 3)).alias("b"))

    def turn(s: Column, k: Column) -> Column:
        moved = F.pmod(s["a"] + F.pmod(F.xxhash64(F.lit(key), k, s["b"]), F.lit(65536)), F.lit(65536))
        return F.struct(s["b"].alias("a"), moved.cast("int").alias("b"))

    def dotted(s: Column) -> Column:
        return F.concat_ws(".", *(F.floor(s[h] / 256).cast("string") if i == 0 else (s[h] % 256).cast("string") for h in "ab" for i in (0, 1)))

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), state, turn, dotted)


def _checksum(text: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled, modulo 10."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(text, "[^0-9]", "")), ""), lambda d: d.cast("int"))
    weighted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda s, d: s + d) % 10


def _card(text: Column, key: str) -> Column:
    start, last = F.substring(text, F.lit(1), F.length(text) - 1), F.right(text, F.lit(1))
    start = permuted(start, key)
    check = F.pmod(last.cast("int") + _checksum(text) - _checksum(F.concat(start, last)), F.lit(10))
    return F.concat(start, check.cast("string"))


def _phone(text: Column, key: str) -> Column:
    country = F.regexp_extract(text, r"^\+\d{1,3}(?=[ .(-])", 0)
    return F.concat(country, permuted(F.substring(text, F.length(country) + 1, F.length(text)), key))


_SURROGATES = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "identity": permuted, "name": _letters_and_last}


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern matches the whole entity; a name's words match none and are names."""
    out = F.lit("name")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def surrogate(kind: Column, entity: Column, key: str) -> Column:
    out = F.lit(None).cast("string")
    for name, make in _SURROGATES.items():
        out = F.when(kind == name, make(entity, key)).otherwise(out)
    return out


def surrogates(entities: DataFrame, key: str, walks: int = 8) -> DataFrame:
    """Surrogate of every distinct entity: entity, kind, surrogate.  Names come as single words.

    Surrogates that are entities themselves are permuted again, at most ``walks`` times; one that
    still clashes then (a very short name can) gets a keyed suffix.
    """
    entities = entities.select("entity").distinct().withColumn("kind", kind_of(F.col("entity")))
    taken = entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("taken"))
    done = None
    walking = entities.withColumn("surrogate", F.col("entity"))
    for walk in range(walks + 1):
        moved = surrogate(F.col("kind"), F.col("surrogate"), key)
        if walk == walks:
            moved = F.concat("surrogate", F.lit("-"), F.substring(F.sha2(F.concat(F.lit(key), "entity"), 256), 1, 12))
        checked = checkpointed(walking.withColumn("surrogate", moved).join(taken, "surrogate", "left"))
        free = checked.where("taken is null" if walk < walks else "true").select("entity", "kind", "surrogate")
        done = free if done is None else done.unionByName(free)
        walking = checked.where("taken").select("entity", "kind", "surrogate")
        if walking.isEmpty():
            break
    return done


def _present(text: Column) -> Column:
    """Whether a text can hold personal data at all: a digit, an at sign, or a title."""
    return (text.rlike("[0-9@]") | text.rlike(PATTERNS["name"])) & text.rlike(ANY)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Documents with surrogates in place of personal data, and ``n_replaced`` places; other columns stay."""
    text = F.col("text")
    some = docs.where(_present(text))
    row = F.xxhash64("doc_id", "text")
    entity = F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))).alias("entity")
    words = F.filter(F.split("entity", " "), lambda w: ~w.rlike(rf"^{_TITLE}\.?$"))
    parts = F.when(F.col("entity").rlike(f"^(?:{PATTERNS['name']})$"), words).otherwise(F.array("entity"))
    found = checkpointed(some.select(row.alias("_row"), entity).select("_row", F.explode(parts).alias("entity")).distinct())
    known = surrogates(found, key)
    by_row = (
        found.join(known, "entity")
        .groupBy("_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_known"),
            F.bool_or(F.col("kind") == "name").alias("_named"),
        )
    )

    def replaced(match: Column) -> Column:
        by_word = F.transform(F.split(match, " "), lambda w: F.coalesce(F.element_at("_known", w), w))
        return F.coalesce(F.element_at("_known", match), F.array_join(by_word, " "))

    def rewritten(pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        places = F.filter(matches, lambda m: m.rlike(ANY) | F.map_contains_key("_known", m))
        parts = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.concat(gap, F.coalesce(replaced(m), F.lit(""))))
        return F.struct(F.array_join(parts, "").alias("text"), F.size(places).cast("bigint").alias("n"))

    changed = (
        some.withColumn("_row", row)
        .join(by_row, "_row")
        .withColumn("_new", F.when(F.col("_named"), rewritten(f"{ANY}|{BARE}")).otherwise(rewritten(ANY)))
        .withColumns({"text": F.col("_new.text"), "n_replaced": F.col("_new.n")})
        .drop("_row", "_known", "_named", "_new")
    )
    clean = docs.where(~F.coalesce(_present(text), F.lit(False))).withColumn("n_replaced", F.lit(0).cast("bigint"))
    return clean.unionByName(changed)
