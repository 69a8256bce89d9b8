"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

All measures are built-in column functions, so whole texts are judged inside the JVM. A text fails
if a measure lies outside its limits in ``RULES``, if it has too few words, or if too many of its
words stand in passages that it repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Frequent short words, by language.
STOP_WORDS = {
    "Arabic": ["في", "من", "على", "إلى", "أن", "هذا"],
    "Czech": ["je", "že", "se", "na", "jsem", "jako"],
    "Dutch": ["de", "het", "een", "van", "dat", "niet", "op", "te"],
    "English": ["the", "of", "and", "to", "in", "that", "is", "on", "for", "with", "as", "at", "by", "are", "was"],
    "Finnish": ["ja", "on", "ei", "että", "oli", "mutta"],
    "French": ["le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "dans", "pour", "est"],
    "German": ["der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "ein", "auf", "dem"],
    "Greek": ["και", "το", "να", "του", "της", "είναι"],
    "Hebrew": ["של", "את", "על", "לא", "הוא"],
    "Hindi": ["के", "है", "में", "की", "और", "का"],
    "Hungarian": ["az", "és", "hogy", "nem", "egy"],
    "Indonesian": ["yang", "dan", "di", "ini", "itu", "dengan"],
    "Italian": ["il", "di", "che", "per", "non", "della", "sono"],
    "Norwegian": ["og", "det", "er", "til", "på", "ikke"],
    "Polish": ["na", "nie", "się", "jest", "że", "do"],
    "Portuguese": ["os", "do", "da", "em", "um", "uma", "não", "para"],
    "Romanian": ["și", "în", "cu", "nu", "pe", "este"],
    "Russian": ["и", "в", "не", "на", "что", "он", "с", "как"],
    "Spanish": ["el", "los", "las", "y", "del", "se", "con", "por", "una", "su", "al", "lo"],
    "Swahili": ["ya", "wa", "kwa", "na", "katika"],
    "Swedish": ["och", "att", "det", "som", "på", "är", "av"],
    "Turkish": ["ve", "bir", "bu", "için", "ile"],
    "Vietnamese": ["và", "của", "là", "có", "không"],
}
# Words in other scripts, many of which put no spaces between words, count as stop words as well.
OTHER_SCRIPT_RUN = r"[\p{L}&&[^\p{IsLatin}\p{IsCyrillic}\p{IsGreek}\p{IsArabic}\p{IsHebrew}\p{IsDevanagari}]]+"

# Measure, numerator, denominator, least and greatest accepted ratio (None: no limit).
RULES = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbol_ratio", "n_symbols", "n_words", None, 0.1),
    ("stop_word_ratio", "n_stop_words", "n_words", 0.02, None),
    ("capital_ratio", "n_capital_runs", "n_words", None, 0.3),
    ("twin_ratio", "n_twins", "n_words", None, 0.2),
    ("dup_line_ratio", "n_dup_lines", "n_lines", None, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs without ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _window_hashes(words_: Column) -> Column:
    """A hash for each window of eight words, made of those of its halves, quarters and words."""
    def joined(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda hash_, at: F.xxhash64(hash_, F.get(hashes, at + apart)))
    single = F.transform(words_, lambda word: F.xxhash64(word))
    whole = _let(single, lambda h: _let(joined(h, 1), lambda h: _let(joined(h, 2), lambda h: joined(h, 4))))
    return F.slice(whole, F.lit(1), F.greatest(F.size(words_) - (WINDOW_WORDS - 1), F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, counted once each.

    Ordered by hash, a repeated window has an equal neighbour; ordered by place again, each adds
    the words that the one before it did not cover.
    """
    def covered(ordered: Column) -> Column:
        def repeated(window: Column, at: Column) -> Column:
            return ((window["hash"] == F.get(ordered, at - 1)["hash"])
                    | F.coalesce(window["hash"] == F.get(ordered, at + 1)["hash"], F.lit(False)))
        places = F.array_sort(F.transform(F.filter(ordered, repeated), lambda window: window["place"]))
        total = F.aggregate(
            places, F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
            lambda sum_, place: F.struct(place.alias("last"), (
                sum_["words"] + F.least(F.lit(WINDOW_WORDS), place - sum_["last"])).alias("words")))
        return total["words"]
    ordered = F.sort_array(F.transform(windows, lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("place"))))
    return F.when(F.size(windows) == F.size(F.array_distinct(windows)), 0).otherwise(_let(ordered, covered))


def _counts(text: Column) -> Column:
    stop_words = sorted({word for words_ in STOP_WORDS.values() for word in words_})

    def over(words_: Column, lines: Column, windows: Column) -> Column:
        return F.struct(
            F.size(words_).alias("n_words"),
            F.length(F.array_join(words_, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _repeated_words(windows).alias("n_repeat_words"),
            (F.size(F.filter(words_, lambda word: F.lower(word).isin(stop_words)))
             + F.regexp_count(text, F.lit(OTHER_SCRIPT_RUN))).alias("n_stop_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).alias("n_capital_runs"),
            F.size(F.filter(words_, lambda word, at: word == F.get(words_, at - 1))).alias("n_twins"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    return _let(words(text), lambda w: _let(lines, lambda l: _let(_window_hashes(w), lambda h: over(w, l, h))))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Judge the whole ``text`` of every row by the threshold table.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in 8-word windows found twice or more in the text) and the others
    that ``RULES`` names; ``base_failed`` (too short or repetitive), ``failed_rules`` (their names)
    and ``kept``. Null and blank texts count no words and fail. Rows are independent; other
    columns are not read.
    """
    counted = documents.select(F.col("doc_id"), _counts(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("counts"))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
             "n_stop_words", "n_capital_runs", "n_twins"]
    result = counted.select("doc_id", *(F.col(f"counts.{name}").cast("long").alias(name) for name in names))
    failed = []
    for name, part, whole, least, most in RULES:
        ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        outside = F.lit(False)
        if least is not None:
            outside |= ratio < least
        if most is not None:
            outside |= ratio > most
        failed.append(F.when(outside, F.lit(name)))
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    result = result.withColumn("base_failed", base).withColumn("failed_rules", F.array_compact(F.array(*failed)))
    return result.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
