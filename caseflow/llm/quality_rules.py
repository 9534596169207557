"""Rule-based quality filter: one table of thresholds, one projection of Spark functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "with", "as", "are", "be", "this", "by", "at", "from",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "für", "auf", "dem", "ein", "eine", "als", "auch", "nicht",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "sur", "par", "pas", "au",
    "el", "los", "las", "y", "en", "del", "se", "por", "con", "para", "no", "lo", "su", "al", "una",
)

LISTED = ("en", "eng", "de", "deu", "ger", "fr", "fra", "fre", "es", "spa")
UNKNOWN = ("", "und", "mul", "zxx", "unknown")
# Function words of other languages in Latin letters, for texts whose language is not given.
OTHER_WORDS = (
    "il", "di", "che", "è", "per", "non", "sono", "della", "uma", "não", "os", "do", "da", "em", "são", "het", "een", "van", "niet", "dat", "zijn", "voor", "met",
    "och", "att", "det", "som", "är", "på", "inte", "og", "er", "til", "ikke", "av", "af", "að", "w", "z", "na", "się", "nie", "jest", "że", "je", "se", "že", "v", "sa", "su",
    "ja", "ei", "että", "oli", "és", "az", "hogy", "nem", "egy", "și", "în", "este", "cu", "nu", "ve", "bir", "bu", "için", "ile", "yang", "dan", "ini", "itu", "dengan", "untuk",
    "và", "của", "là", "không", "có", "ir", "yra", "kad", "els", "amb", "ya", "wa", "kwa", "ang", "ng", "të", "dhe", "në", "eta",
)

# A text is kept if each ratio lies between its two limits.
RULES: tuple[tuple[str, str, float, float], ...] = (
    # name, ratio of the counts, lowest, highest
    ("mean_word_length", "word_chars / n_words", 2.0, 12.0),
    ("symbols_per_word", "n_symbols / n_words", 0.0, 0.2),
    ("stop_word_share", "n_stop_words / n_words", 0.03, 2.0),
    ("dup_line_share", "n_dup_lines / n_lines", 0.0, 0.5),
    ("capitals_share", "n_capitals / word_chars", 0.0, 0.4),
)
FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words


def judged(documents: DataFrame) -> DataFrame:
    """Add `quality` to each row: its counts, base_failed, failed (names of broken rules) and kept.

    Words are runs without ASCII white space. A null or blank text has none and fails. Rows are
    neither dropped nor reordered. A column named quality is replaced.

    The stop-word limit holds for texts in Latin letters and in a language of the word list. A column
    named lang, if there is one, tells the language; without it the words of a text do.
    """
    others = [f"row.`{name}`" for name in documents.columns if name != "quality"]
    return _judged(documents).select(*others, "quality")


def passing(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that the rules keep, with their columns as they are."""
    # Spark would move a plain filter below the steps and repeat them for each word. It leaves one
    # above row numbers where it is.
    numbered = _judged(documents).withColumn("number", F.monotonically_increasing_id())
    return numbered.where("quality.kept and number >= 0").select("row.*")


def _judged(documents: DataFrame) -> DataFrame:
    """(row, quality): each row whole, so that its columns can't clash with the steps in between."""
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(lang, F.lit("")).alias("lang"))
    text = F.col("text")
    # Each step is a column of its own, so that Spark works it out once for all that use it.
    counted = (
        rows.withColumn("words", F.filter(F.split(text, WORD_BREAK), lambda word: word != ""))
        .withColumn("windows", _window_hashes("words"))
        .withColumn("sorted", _sorted_if_repeated("windows"))
        .withColumn("repeats", _repeated_places("sorted"))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    )
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered("repeats").alias("n_repeat_words"),
        # One is granted: a dozen words can lack them by chance.
        (1 + F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS)))).cast("long").alias("n_stop_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    code = F.lower(F.regexp_extract("lang", "^[A-Za-z]*", 0))
    whole = counted.select("row", "text", "lang", counts.alias("quality"))
    return whole.select("row", _verdict(_listed(text, code)).alias("quality"))


def _listed(text: Column, lang: Column) -> Column:
    """Whether the stop words can be expected in a text, by its script and language."""
    latin = 2 * F.regexp_count(text, F.lit(r"\p{IsLatin}")) >= F.regexp_count(text, F.lit(r"\p{L}"))
    others = F.size(F.filter(F.split(text, WORD_BREAK), lambda word: F.lower(word).isin(*OTHER_WORDS)))
    lowest = next(low for name, _, low, _ in RULES if name == "stop_word_share")
    return latin & (lang.isin(*LISTED) | (lang.isin(*UNKNOWN) & (others < lowest * F.col("quality.n_words"))))


def _verdict(listed: Column) -> Column:
    """The table of rules as one expression over the counts; `listed` tells where stop words count."""
    value = "quality."
    base = (F.col(value + "n_words") < FEWEST_WORDS) | (
        100 * F.col(value + "n_repeat_words") > MOST_REPEATED * F.col(value + "n_words")
    )
    broken = {name: ~F.coalesce(_ratio(ratio).between(low, high), F.lit(False)) for name, ratio, low, high in RULES}
    broken["stop_word_share"] &= listed
    failed = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in broken.items())))
    whole = F.col("quality").withField("base_failed", base).withField("failed", failed)
    return whole.withField("kept", ~base & (F.size(failed) == 0))


def _ratio(ratio: str) -> Column:
    above, below = ratio.split(" / ")
    return F.try_divide(F.col("quality." + above), F.col("quality." + below))


def _window_hashes(words: str) -> Column:
    """A hash of each run of five words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(F.col(words), i + k) for k in range(1, WINDOW))))


def _sorted_if_repeated(windows: str) -> Column:
    """Hashes with their places, equal ones side by side; nothing if all differ."""
    placed = F.transform(windows, lambda value, i: F.struct(value.alias("value"), i.alias("place")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed))


def _repeated_places(ordered: str) -> Column:
    """Places of the windows found twice or more, in the order of the text."""

    def value(i: Column) -> Column:
        return F.get(F.col(ordered), i)["value"]

    repeated = F.filter(ordered, lambda x, i: x["value"].eqNullSafe(F.when(i > 0, value(i - 1))) | x["value"].eqNullSafe(value(i + 1)))
    return F.sort_array(F.transform(repeated, lambda x: x["place"]))


def _covered(places: str) -> Column:
    """Number of words that the five-word windows at these places cover together."""
    new = F.transform(places, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col(places), i + 1) - x, F.lit(WINDOW))))
    return F.coalesce(F.aggregate(new, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long")
