"""Replace personal data by keyed surrogates of the same type and form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.storage import stored

TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"), "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа")}
TITLES["n"] = ("Dr", "Prof", "Doctor", "Professor", "Judge", "Captain", "Officer", "доктор", "профессор")  # of any gender
GIVEN_NAMES = {
    ("latin", "m"): ("Adam", "Bruno", "Daniel", "Erik", "Felix", "Hugo", "Jonas", "Leo", "Marco", "Oscar", "Paul", "Simon"),
    ("latin", "f"): ("Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Hanna", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("latin", "n"): ("Alex", "Charlie", "Jules", "Kim", "Noa", "Robin", "Sam", "Toni"),
    ("cyrillic", "n"): ("Валя", "Женя", "Саша", "Слава", "Шура"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Кирилл", "Олег"),
    ("cyrillic", "f"): ("Алла", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Мария", "Ольга"),
}
# Java patterns; the first that fits at a place names the type. A person follows a title.
PATTERNS: dict[str, str] = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)+\p{L}{2,}+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-fA-F]*+\d)(?=\d*+[a-fA-F])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "card": r"(?<![\d-])(?:\d{4}[ -]?){3}\d{2,7}(?![\d-])",
    "phone": r"(?<![\d\p{L}])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
    # Without one, only with an area code in brackets, a leading zero, or grouped as 3, 3 and 4 digits.
    r"|(?:\(\d{2,4}\) ?|0\d{1,4}[ .-])\d{3,4}[ .-]\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    # After a country code also: pairs of digits, an area code and the rest, or no grouping at all.
    r"|\+\d{1,3}[ .-]?\(?\d{1,3}\)?(?:[ .-]\d{3})?(?:[ .-]\d{2}){2,4}|\+\d{1,3}[ .-]?\(?\d{1,5}\)?[ .-]\d{4,10}|\+\d{1,3}[ .-]?\d{6,12})(?!\d)",
    "person": r"(?<!\p{L})(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?",
}
ANY = "|".join(PATTERNS.values())
# Country codes have one to three digits, which the first ones tell.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
HINT = r"[@\d]|" + PATTERNS["person"]  # no entity without one of these
# A character gives way to another of its own alphabet, so script, case and layout stay.
ALPHABETS = (
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
MOST_TRIES = 50


def entity_type(entity: Column) -> Column:
    """Name of the first pattern that fits the whole entity; `number` if a card number's check digit is wrong."""
    kind = F.coalesce(*(F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in PATTERNS.items()), F.lit("phone"))
    return F.when((kind == "card") & ~F.call_function("luhn_check", F.regexp_replace(entity, r"\D", "")), F.lit("number")).otherwise(kind)


def parts(entity: Column, kind: Column) -> Column:
    """(kind, entity) of what is replaced by itself: the names of a person, or the whole entity; no plain number."""
    words = F.split(entity, " ")
    title = F.regexp_replace(F.get(words, F.lit(0)), r"\.", "")
    gender = F.when(title.isin(*TITLES["f"]), F.lit("f")).when(title.isin(*TITLES["n"]), F.lit("n")).otherwise(F.lit("m"))
    family = F.struct(F.lit("family").alias("kind"), F.element_at(words, -1).alias("entity"))
    given = F.struct(F.concat(F.lit("given "), gender).alias("kind"), F.get(words, F.lit(1)).alias("entity"))
    whole = F.struct(kind.alias("kind"), entity.alias("entity"))
    return F.when(kind == "person", F.when(F.size(words) > 2, F.array(given, family)).otherwise(F.array(family))).when(kind != "number", F.array(whole)).otherwise(F.array())


def canonical(entity: Column, kind: Column) -> Column:
    """What all mentions of one entity share: its letters and digits in lower case."""
    return F.when(kind.isin("ip", "email"), F.lower(entity)).otherwise(F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")))


def _number(digest: Column, place: Column) -> Column:
    """A number from 0 to 65535 for a place in an entity, drawn from its digest."""
    return F.conv(F.substring(digest, F.pmod(place * 4, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int")


def _respelled(text: Column, digest: Column) -> Column:
    """Replace each letter and digit, by its place among the letters and digits."""

    def other(character: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        drawn = _number(digest, place)
        return F.coalesce(
            *(F.when(F.instr(F.lit(letters), character) > 0, F.substring(F.lit(letters), F.pmod(drawn, F.lit(len(letters))) + 1, F.lit(1))) for letters in ALPHABETS),
            character,
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The replacement of one part: the same for all its mentions, whatever their layout.

    Names grow with the attempts, so that there are always enough of them.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, canonical(entity, kind), attempt.cast("string")), 512)
    parts = {  # what stays, what is respelled, what stays
        "email": r"^()(.*)(\.\p{L}+)$", "phone": rf"^({COUNTRY}|)(.*)()$", "card": r"^()(.*)()$",
    }
    spelled = {
        name: F.concat(F.regexp_extract(entity, cut, 1), _respelled(F.regexp_extract(entity, cut, 2), digest), F.regexp_extract(entity, cut, 3))
        for name, cut in parts.items()
    }
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda _, i: (F.pmod(_number(digest, i), F.lit(254)) + 1).cast("string")), ".")
    drawn = F.substring(F.repeat(digest, F.ceil(F.length(entity) / 128).cast("int")), F.lit(1), F.length(entity))
    secret = F.when(entity.rlike("[A-F]"), _cased(drawn, entity)).otherwise(drawn)
    return (
        F.when(kind == "ip", octets).when(kind == "secret", secret).when(kind == "family", _respelled(F.concat(entity, F.repeat(F.substring(entity, -1, 1), F.floor(attempt / 3).cast("int"))), digest))
        .when(kind.startswith("given"), _given(entity, kind, attempt, digest))
        .when(kind == "email", spelled["email"]).when(kind == "card", spelled["card"]).otherwise(spelled["phone"])
    )


def _cased(drawn: Column, entity: Column) -> Column:
    """Hexadecimal digits in upper case where the entity has capitals, or throughout if it has no small letter."""
    mixed = F.transform(F.split(drawn, ""), lambda digit, i: F.when(F.substring(entity, i + 1, F.lit(1)).rlike("[A-F]"), F.upper(digit)).otherwise(digit))
    return F.when(entity.rlike("[a-f]"), F.array_join(mixed, "")).otherwise(F.upper(drawn))


def _given(entity: Column, kind: Column, attempt: Column, digest: Column) -> Column:
    """A given name of the same gender and script, or several joined by hyphens after some attempts."""
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))

    def drawn(names: tuple[str, ...]) -> Column:
        listed = F.array(*map(F.lit, names))
        places = F.sequence(F.lit(0), F.floor(attempt / 4).cast("int"))
        return F.array_join(F.transform(places, lambda k: F.get(listed, F.pmod(_number(digest, k), F.lit(len(names))))), "-")

    return F.coalesce(*(F.when((script == alphabet) & (kind == f"given {gender}"), drawn(names)) for (alphabet, gender), names in GIVEN_NAMES.items()))


def bare_names(entities: Column) -> Column:
    """(name, made) for the ways to mention persons without a title: in full, by family or by given name.

    `entities` lists (entity, made), the mentions of a text with their surrogates. Full names come
    first, and of persons who share a name the first one.
    """
    persons = F.filter(entities, lambda x: x["entity"].rlike("^(?:" + PATTERNS["person"] + ")$"))
    words = F.transform(persons, lambda x: F.struct(F.split(x["entity"], " ").alias("name"), F.split(x["made"], " ").alias("made")))
    in_full = F.filter(words, lambda x: F.size(x["name"]) > 2)

    def part(people: Column, pick: Callable[[Column], Column]) -> Column:
        return F.transform(people, lambda x: F.struct(pick(x["name"]).alias("name"), pick(x["made"]).alias("made")))

    return F.concat(
        part(in_full, lambda name: F.concat_ws(" ", F.get(name, F.lit(1)), F.get(name, F.lit(2)))),
        part(words, lambda name: F.element_at(name, -1)),
        part(in_full, lambda name: F.get(name, F.lit(1))),
    )


def _zipped(between: Column, made: Column) -> Column:
    """The pieces of a text with the surrogates that go between them."""
    pairs = F.arrays_zip(between.alias("before"), made.alias("made"))
    return F.array_join(F.transform(pairs, lambda part: F.concat(part["before"], F.coalesce(part["made"], F.lit("")))), "")


def reissued(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, attempt) of the entities whose first surrogate is taken.

    `entities` has a distinct (kind, canonical) and one spelling `entity` in each row. A surrogate
    is taken if another entity has it, or if it is itself found in the texts. All but one of those
    that share a surrogate draw again until none is taken. A given name may be one of the texts', as
    the family name tells persons apart from those who really have it.
    """
    known = stored(entities.withColumn("attempt", F.lit(0)))
    originals = known.where("kind not like 'given%'").select("kind", F.col("canonical").alias("made"), F.lit(True).alias("exists"))
    first = Window.partitionBy("kind", "made").orderBy("attempt", "canonical")
    for _ in range(MOST_TRIES):
        made = canonical(surrogate(F.col("entity"), F.col("kind"), F.col("attempt"), key), F.col("kind"))
        drawn = known.withColumn("made", made).withColumn("place", F.row_number().over(first)).join(originals, ["kind", "made"], "left")
        taken = F.col("exists").isNotNull() | (F.col("place") > 1)
        known = stored(drawn.select("kind", "canonical", "entity", (F.col("attempt") + taken.cast("int")).alias("attempt"), taken.alias("taken")))
        if known.where("taken").isEmpty():
            return known.where("attempt > 0").select("kind", "canonical", "attempt")
        known = known.drop("taken")
    raise ValueError("there are more entities of a form than surrogates")


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """`documents` with each personal datum in `text` replaced, plus n_entities.

    Finds e-mail and IP addresses, phone and card numbers, hexadecimal secrets and persons named
    with a title; these also where the same text names them without it. Given and family names are
    replaced each by itself, so a person keeps the family name however they are mentioned. The same
    datum gets the same surrogate in all documents, different data get different ones, and without
    `key` none can be traced back. A text without any is unchanged; a null stays null with 0 entities. Repeated rows are kept. A column named n_entities is replaced.
    """
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    found = F.when(hinted, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    mentions = documents.select("doc_id", F.explode(found).alias("entity"))
    mentions = mentions.select("doc_id", F.inline(parts(F.col("entity"), entity_type(F.col("entity")))))
    mentions = mentions.withColumn("canonical", canonical(F.col("entity"), F.col("kind")))
    again = stored(reissued(mentions.groupBy("kind", "canonical").agg(F.min("entity").alias("entity")), key))
    rows, attempts = documents, F.create_map().cast("map<string,int>")
    if not again.isEmpty():
        name = F.concat_ws("|", "kind", "canonical")
        pairs = mentions.join(again, ["kind", "canonical"]).select("doc_id", F.struct(name, "attempt").alias("pair")).distinct()
        by_document = pairs.groupBy(F.col("doc_id").alias("_id")).agg(F.map_from_entries(F.collect_list("pair")).alias("_attempts"))
        rows = documents.join(by_document, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
        attempts = F.coalesce("_attempts", attempts)

    def part_made(part: Column) -> Column:
        kind, entity = part["kind"], part["entity"]
        attempt = F.coalesce(F.element_at(attempts, F.concat_ws("|", kind, canonical(entity, kind))), F.lit(0))
        return surrogate(entity, kind, attempt, key)

    def replaced(entity: Column) -> Column:
        kind = entity_type(entity)
        made = F.array_join(F.transform(parts(entity, kind), part_made), " ")
        return F.when(kind == "number", entity).when(kind == "person", F.concat_ws(" ", F.substring_index(entity, " ", 1), made)).otherwise(made)

    def without_names(piece: Column) -> Column:
        """Replace the bare names in a piece of text between two entities."""
        made = F.transform(F.regexp_extract_all(piece, F.col("_bare"), F.lit(0)), lambda name: F.get(F.filter("_names", lambda x: x["name"] == name), F.lit(0))["made"])
        return _zipped(F.split(piece, F.col("_bare")), made)

    entities = F.arrays_zip(F.col("_found").alias("entity"), F.col("_made").alias("made"))
    any_name = F.array_join(F.array_distinct(F.transform("_names", lambda x: x["name"])), "|")
    bare = F.when(F.size("_names") > 0, F.concat(F.lit(r"(?<!\p{L})(?:"), any_name, F.lit(r")(?!\p{L})")))
    n_bare = F.when(F.col("_bare").isNotNull(), F.regexp_count(F.array_join("_between", "\n"), F.col("_bare")))
    between = F.when(F.col("_bare").isNotNull(), F.transform("_between", without_names)).otherwise(F.col("_between"))
    return (
        rows.withColumn("_found", found)
        .withColumn("_made", F.transform("_found", replaced))
        .withColumn("_between", F.when(F.size("_found") > 0, F.split("text", ANY)))
        .withColumn("_names", bare_names(entities))
        .withColumn("_bare", bare)
        .withColumn("n_entities", (F.coalesce(F.size(F.filter(entities, lambda x: x["entity"] != x["made"])), F.lit(0)) + F.coalesce(n_bare, F.lit(0))).cast("long"))
        .withColumn("text", F.when(F.col("n_entities") > 0, _zipped(between, F.col("_made"))).otherwise(F.col("text")))
        .drop("_found", "_made", "_between", "_names", "_bare", "_attempts")
    )
