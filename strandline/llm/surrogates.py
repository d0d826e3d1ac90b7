"""Personal data replaced by surrogates of the same kind and format.

Mail and network addresses, phone and card numbers, keys, passwords and titled
names are found by patterns.  Each distinct entity gets one surrogate, derived
from a secret key, so all its mentions stay recognisable as one.  Given and
family names are entities of their own: Mr. Smith and Dr. John Smith keep the
same family name.  Digits stay digits and letters keep their case and script;
card numbers keep a valid check digit, and given names their title's gender.
Surrogates that would fall together, or equal another real entity, are drawn
again until all differ.  After a few draws they get longer, so that formats with
little room, such as two-letter addresses, don't run out.

Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.session import shared_dir

MALE_TITLES = r"Mr|Herr|Monsieur|Señor|Sr|г-н|господин"
FEMALE_TITLES = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа"
OTHER_TITLES = r"Dr|Prof|Κ|Δρ|д-р"
TITLES = f"{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}"
#: What each kind of entity looks like.  The first kind that fits a mention is
#: its kind.  All patterns ignore case but that of names.
KINDS = {
    "email": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{M}\p{N}_.%+-]++@(?:[\p{L}\p{M}\p{N}-]+\.)+\p{L}[\p{L}\p{M}]+(?![\p{L}\p{N}])",
    "ip": r"(?<![\w.])(?<!(?i:version|release|v\.?)\s?)(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\w]|-\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{3,4}(?![\w]|-\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "access_key": r"(?i:\bAKIA[0-9A-Z]{16}\b)",
    "secret": r"(?i:(?<=\b(?:password|passwd|secret|token|api_key)\s{0,2}[=:]\s{0,2}[\"']?)[\p{L}\p{N}_/+=.~-]{8,}+)",
    "name": rf"(?<![\p{{L}}-])(?:{TITLES})\.? \p{{Lu}}[\p{{Ll}}'’]+(?:[ -]\p{{Lu}}[\p{{Ll}}'’]+)?",
}
ANY = "|".join(KINDS.values())
DIGITS, HEX, LETTERS = "0123456789", "abcdef", "abcdefghijklmnopqrstuvwxyz"
CYRILLIC, GREEK = "абвгдежзиклмнопрстуфхцчш", "αβγδεζηθικλμνξοπρστυφχψω"
#: Given names for either gender in Latin, Cyrillic and Greek script.
GIVEN = {
    ("male", "latin"): "Adrian Bruno Carlos Daniel Emil Felix Hugo Leon Martin Oscar Paul Victor",
    ("female", "latin"): "Alice Bianca Clara Diana Elena Flora Helena Julia Laura Maria Nora Sofia",
    ("male", "cyrillic"): "Андрей Борис Виктор Денис Иван Максим Олег Павел",
    ("female", "cyrillic"): "Алиса Вера Дарья Елена Ирина Мария Ольга София",
    ("male", "greek"): "Αλέξης Γιάννης Δημήτρης Κώστας Νίκος Πέτρος",
    ("female", "greek"): "Άννα Βασιλική Ελένη Κατερίνα Μαρία Σοφία",
}
#: Consonants and vowels that new names are made of.
SYLLABLES = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдклмнрст", "аеиоу"), "greek": ("βγδκλμνπρστ", "αειου")}
#: Draws before a surrogate gets longer than what it stands for.
SHORT_DRAWS = 6
NOT_WORD = r"[^\p{L}\p{N}]"


def kind_of(mention: Column) -> Column:
    """The kind of a mention; a secret is what fits no other pattern."""
    kind = F.lit("secret")
    for name in reversed([k for k in KINDS if k != "secret"]):
        kind = F.when(mention.rlike(rf"^(?:{KINDS[name]})$"), name).otherwise(kind)
    return kind


def identity(kind: Column, mention: Column) -> Column:
    """What all mentions of one entity share: letters and digits in lower case."""
    return F.lower(F.when(kind.isin("ip", "email"), mention).otherwise(F.regexp_replace(mention, NOT_WORD, "")))


def gender_of(mention: Column) -> Column:
    return F.when(mention.rlike(rf"^(?:{FEMALE_TITLES})\.? "), "female").when(mention.rlike(rf"^(?:{MALE_TITLES})\.? "), "male")


def parts_of(kind: Column, mention: Column) -> Column:
    """The entities of a mention: a name's given and family name, or the whole."""

    def part(of: Column, text: Column) -> Column:
        return F.struct(of.alias("kind"), text.alias("part"))

    name = F.split(F.regexp_replace(mention, r"^\S+ ", ""), " ")
    family = part(F.lit("family"), F.element_at(name, -1))
    return F.when(kind != "name", F.array(part(kind, mention))).when(F.size(name) > 1, F.array(part(F.lit("given"), F.get(name, F.lit(0))), family)).otherwise(F.array(family))


def _byte(stream: Column, place: Column) -> Column:
    """A number from 0 to 255 out of a digest of 128 hexadecimal digits."""
    return F.conv(F.substr(stream, F.pmod(place, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(alphabet: str, number: Column) -> Column:
    return F.substr(F.lit(alphabet), F.pmod(number, F.lit(len(alphabet))) + 1, F.lit(1))


def _longer(mention: Column, stream: Column, draw: Column) -> Column:
    """Letters or digits that late draws get more of, by how a mention begins."""
    more = F.substr(stream, F.lit(1), F.greatest(draw - SHORT_DRAWS, F.lit(0)))
    digits = F.regexp_extract(mention, r"[\p{L}\p{N}]", 0).rlike("[0-9]")
    return F.when(digits, F.translate(more, "abcdef", "123456")).otherwise(F.translate(more, "0123456789", "abcdefabcd"))


def _same_format(kind: Column, mention: Column, stream: Column, draw: Column) -> Column:
    """Redraw letters and digits, but keep the rest: a phone's country code,
    a card's first digit, a key's prefix, the last part of a mail address."""
    is_hex = (kind == "secret") & mention.rlike("^[0-9a-fA-F]+$")
    before = F.when(kind == "phone", F.length(F.regexp_extract(mention, r"^\+\d{1,3}(?=[ .(-])", 0))).when(kind == "card", 1).when(kind == "access_key", 4).otherwise(0)
    after = F.when(kind == "email", F.length(F.regexp_extract(mention, r"\.[\p{L}\p{M}]+$", 0))).otherwise(0)

    def redraw(char: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.substr(mention, F.lit(1), at), NOT_WORD, ""))
        draw = _byte(stream, place)
        letter = F.when(is_hex, _pick(HEX, draw)).when(char.rlike(r"\p{IsCyrillic}"), _pick(CYRILLIC, draw)).when(char.rlike(r"\p{IsGreek}"), _pick(GREEK, draw)).otherwise(_pick(LETTERS, draw))
        return (
            F.when((at < before) | (at >= F.length(mention) - after), char)
            .when(char.rlike("[0-9]"), _pick(DIGITS, draw))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    redrawn = F.array_join(F.transform(F.split(mention, ""), redraw), "")
    return F.concat(F.substr(redrawn, F.lit(1), before), _longer(mention, stream, draw), F.substr(redrawn, before + 1))


def _check_digit(number: Column) -> Column:
    """Replace the last digit of a card number by its check digit."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    weighed = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(weighed, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substr(number, F.lit(1), F.length(number) - 1), F.pmod(10 - F.pmod(total, F.lit(10)), F.lit(10)).cast("string"))


def _name(kind: Column, part: Column, gender: Column, stream: Column, draw: Column) -> Column:
    """A given or family name of the same gender and script."""

    def of_script(script: str) -> Column:
        consonants, vowels = SYLLABLES[script]
        sounds = [_pick(consonants if i % 2 else vowels, _byte(stream, F.lit(i))) for i in range(1, 8)]
        made = F.concat(F.initcap(F.concat(*sounds)), F.translate(_longer(F.lit("a"), stream, draw), "abcdef", vowels + consonants[:1]))

        def listed(of: str) -> Column:
            names = GIVEN[of, script].split()
            return F.element_at(F.array(*map(F.lit, names)), F.pmod(_byte(stream, F.lit(0)), F.lit(len(names))) + 1)

        given = F.when(gender == "female", listed("female")).otherwise(listed("male"))
        ending = {"latin": "a", "cyrillic": "а", "greek": "α"}[script]
        return F.when((kind == "given") & (draw == 0), given).when((kind == "given") & (gender == "female"), F.concat(made, F.lit(ending))).otherwise(made)

    slavic = F.regexp_extract(F.lower(part), r"(?:ов|ев|ин)а?$", 0)
    return F.when(part.rlike(r"\p{IsCyrillic}"), F.concat(of_script("cyrillic"), F.when(kind == "family", slavic).otherwise(""))).when(part.rlike(r"\p{IsGreek}"), of_script("greek")).otherwise(of_script("latin"))


def surrogate(kind: Column, part: Column, gender: Column, key: str, draw: Column) -> Column:
    """The surrogate of an entity in the format of one of its mentions;
    ``draw`` numbers the tries."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity(kind, part), draw.cast("string")), 512)
    address = F.concat_ws(".", (_byte(stream, F.lit(0)) % 223 + 1).cast("string"), *(_byte(stream, F.lit(i)).cast("string") for i in (1, 2, 3)))
    redrawn = _same_format(kind, part, stream, draw)
    return F.when(kind == "ip", address).when(kind.isin("given", "family"), _name(kind, part, gender, stream, draw)).when(kind == "card", _check_digit(redrawn)).otherwise(redrawn)


def assign(mentions: DataFrame, key: str) -> DataFrame:
    """``mention`` and ``replacement`` for each distinct ``mention``.

    Entities whose surrogate another entity has, or that is itself a real
    entity, draw again; the one with the smallest identity keeps its draw.
    """
    shared_dir(mentions.sparkSession)
    kind = kind_of(F.col("mention"))
    found = mentions.select("mention").distinct().select("mention", gender_of(F.col("mention")).alias("gender"), F.posexplode(parts_of(kind, F.col("mention"))).alias("place", "x"))
    known = found.select("mention", "gender", "place", "x.kind", "x.part", identity(F.col("x.kind"), F.col("x.part")).alias("entity")).checkpoint()
    entities = known.groupBy("kind", "entity").agg(F.min("part").alias("part"), F.min("gender").alias("gender"))
    real = entities.select("kind", F.col("entity").alias("new"), F.lit(True).alias("is_real"))
    settled = entities.withColumn("draw", F.lit(0))

    def drawn_for(part: str) -> Column:
        return surrogate(F.col("kind"), F.col(part), F.col("gender"), key, F.col("draw"))

    while True:
        drawn = settled.withColumn("new", identity(F.col("kind"), drawn_for("part"))).checkpoint()
        # The earliest draw stays, so that settled entities don't move again.
        first = drawn.groupBy("kind", "new").agg(F.min(F.struct("draw", "entity"))["entity"].alias("owner"))
        judged = drawn.join(first, ["kind", "new"]).join(real, ["kind", "new"], "left")
        again = (F.col("owner") != F.col("entity")) | F.col("is_real").isNotNull()
        judged = judged.select("kind", "entity", "part", "gender", again.alias("again"), (F.col("draw") + again.cast("int")).alias("draw")).checkpoint()
        settled = judged.drop("again")
        if judged.where("again").isEmpty():
            break
    draws = settled.select("kind", "entity", "gender", "draw")
    new = known.drop("gender").join(draws, ["kind", "entity"]).select("mention", "kind", "place", drawn_for("part").alias("new"))
    ordered = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "new"))), lambda x: x["new"]), " ")
    title = F.when(F.max("kind").isin("given", "family"), F.regexp_extract("mention", r"^\S+ ", 0)).otherwise("")
    return new.groupBy("mention").agg(F.concat(title, ordered).alias("replacement"))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``; other columns and rows stay.

    Null and empty texts stay as they are, repeated rows get equal surrogates,
    and an empty table gives an empty result.  The same key gives the same
    surrogates again over the same table.
    """
    columns = docs.columns
    text = F.col(text_col)
    # All patterns but that of names need a digit, an @ or a sign of assignment.
    found = F.when(text.rlike(rf"[0-9@=:]|(?:{TITLES})\.? \p{{Lu}}"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    marked = docs.withColumn("__found", F.coalesce(found, F.array().cast("array<string>")))
    some = marked.where(F.size("__found") > 0)
    lists = some.select("__found").distinct().checkpoint()
    places = lists.select("__found", F.posexplode("__found").alias("place", "mention"))
    changed = places.join(assign(places.select("mention"), key), "mention")
    ordered = F.array_sort(F.collect_list(F.struct("place", "replacement")))
    changed = changed.groupBy("__found").agg(F.transform(ordered, lambda x: x["replacement"]).alias("__new"))
    parts = F.zip_with(F.split(text, ANY, -1), F.col("__new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    replaced = some.join(changed, "__found").withColumn(text_col, F.array_join(parts, ""))
    return marked.where(F.size("__found") == 0).select(*columns).unionByName(replaced.select(*columns))
