"""Quality rules by distribution divergence, with built-in functions only.

Prose in one language has a stable mix of character classes and of its most common words. Menus,
symbol soup, shouting and keyword lists do not. Both histograms of a document are compared with
its language's reference by Jensen-Shannon distance. References are learnt from the whole corpus,
so any language works without a word list.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm.documents import (
    SPACE,
    WORD,
    row_key,
    text_or_empty,
    drop_rows_by_key,
    words,
)
from curbline.llm.expressions import let, array_sum
from curbline.operators.lookup import LookupTable
from curbline.scratch import materialize

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Lower-case and caseless letters, and white space, make up most of any prose. Spelled out, ASCII is matched by table.
_USUAL_CHARACTERS = rf"[{string.ascii_lowercase} ]++|[{SPACE}\p{{Ll}}\p{{Lo}}\p{{M}}]++"
# The classes counted among the rest: capitals, digits and the punctuation of sentences.
_RARER_CLASSES = (r"\p{Lu}", r"\p{N}", r"""[.,;:!?'"()\-¡¿«»‘’“”„–—…、。，]""")

# Shares are summed as whole millionths, so that a reference does not depend on the order of the rows.
_MILLION = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """The limits of the base rules and of the two distances.

    The word histogram has a bin for each of a language's ``common_words`` and one for all others.
    They are function words, told by having at most ``common_word_length`` characters.

    A short text strays from its reference by chance. The squared limit of a distance is therefore
    raised by its ``slack`` divided by the number of characters or words counted. Below
    ``min_histogram_words`` the word histogram is not judged at all, and a language with fewer than
    ``min_reference_documents`` different usable documents has no reference.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    char_slack: float = 20.0
    max_word_distance: float = 0.25
    word_slack: float = 5.0
    common_words: int = 20
    common_word_length: int = 5
    min_histogram_words: int = 50
    min_reference_documents: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row: ``doc_id``, the ``BASE_MEASURES``, ``base_failed``, ``kept``, both distances and its ``row_key``.

    A document fails the base rules if it has too few words, or too many of them lie in eight-word
    windows that occur twice. It is kept if it passes them and neither distance exceeds its limit.
    A distance is null, and rejects nothing, where the text is too short or there is no reference.

    A null text has no words and fails. A null or absent ``lang`` is a language of its own. Every
    row gets its own result, also if its id is null or repeated, and an empty table gives none.
    Other columns are ignored.
    """
    texts = docs.select(
        row_key(_language(docs)),
        _language(docs).alias("lang"),
        text_or_empty().alias("text"),
    )
    vocabularies = LookupTable.computed(
        common_words(texts, rules.common_words, rules.common_word_length)
    )
    profiles = materialize(
        _compute_profiles(vocabularies.join(texts, ["lang"], "left"), rules)
    )
    # Junk drags the first references toward itself, so the final ones come from what those keep.
    plausible = _judged(profiles, profiles.filter("not base_failed"), rules).filter(
        "kept"
    )
    return _judged(profiles, plausible, rules).select(
        "row_key.doc_id",
        *BASE_METRICS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns."""
    return drop_rows_by_key(
        docs, row_key(_language(docs)), evaluate_quality(docs, rules).filter("not kept")
    )


def common_words(texts: DataFrame, count: int, max_length: int) -> DataFrame:
    """For each ``lang``, its ``vocabulary``: the short words found in most documents, ties by code point."""
    short_words = F.regexp_extract_all(
        "text", F.lit(rf"(?<!\S)\S{{1,{max_length}}}+(?!\S)"), 0
    )
    found = texts.select("lang", F.explode(F.array_distinct(short_words)).alias("word"))
    place = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    leading = (
        found.groupBy("lang", "word")
        .count()
        .withColumn("place", place)
        .filter(F.col("place") <= count)
    )
    return leading.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("vocabulary")
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """The distance of two histograms with the same bins: 0 for equal shares, 1 if no bin is filled in both."""

    def shares(histogram: Column) -> Column:
        return let(
            array_sum(histogram),
            lambda whole: F.transform(
                histogram, lambda count: F.try_divide(count, whole)
            ),
        )

    def surprise(share: Column, other: Column) -> Column:
        return F.when(share == 0, 0.0).otherwise(
            share * F.log2(2 * share / (share + other))
        )

    terms = F.zip_with(
        shares(counts),
        shares(reference),
        lambda p, q: (surprise(p, q) + surprise(q, p)) / 2,
    )
    return F.sqrt(F.abs(array_sum(terms, "double")))


def _language(docs: DataFrame) -> Column:
    return (
        F.coalesce(F.col("lang").cast("string"), F.lit(""))
        if "lang" in docs.columns
        else F.lit("")
    )


def _judged(profiles: DataFrame, examples: DataFrame, rules: QualityRules) -> DataFrame:
    """Add both distances from the references of the ``examples``, and the verdict."""
    n_words = F.col("n_words")
    n_chars = array_sum(F.col("char_counts"))
    char_distance = jensen_shannon_distance(
        F.col("char_counts"), F.col("char_reference")
    )
    word_distance = jensen_shannon_distance(
        F.col("word_counts"), F.col("word_reference")
    )
    distances = {
        "char_distance": F.when(n_words >= max(rules.min_words, 1), char_distance),
        "word_distance": F.when(
            n_words >= max(rules.min_histogram_words, 1), word_distance
        ),
    }
    odd_chars = _exceeds_limit(
        F.col("char_distance"), rules.max_char_distance, rules.char_slack, n_chars
    )
    odd_words = _exceeds_limit(
        F.col("word_distance"), rules.max_word_distance, rules.word_slack, n_words
    )
    compared = LookupTable.computed(_build_reference_histograms(examples, rules)).join(
        profiles, ["lang"], "left"
    )
    return compared.withColumns(distances).withColumn(
        "kept", ~(F.col("base_failed") | odd_chars | odd_words)
    )


def _exceeds_limit(
    distance: Column, limit: float, slack: float, counted: Column
) -> Column:
    return F.coalesce(
        distance * distance > limit**2 + F.try_divide(F.lit(slack), counted),
        F.lit(False),
    )


def _compute_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """The base measures and both histograms of each text."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # A generator's output is computed once per row, however many expressions use it.
    parts = F.struct(
        words(text).alias("words"),
        F.regexp_replace(text, _USUAL_CHARACTERS, "").alias("rarer"),
    )
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("rarer", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda each: F.size(each) - F.size(F.array_distinct(each)))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(text).alias("n_chars"),
        F.length("rarer").alias("n_rarer"),
        F.array(
            *[F.regexp_count("rarer", F.lit(each)) for each in _RARER_CLASSES]
        ).alias("rarer_counts"),
        _count_occurrences(F.col("vocabulary"), F.col("words")).alias("common_counts"),
    )
    measured = texts.select("*", F.inline(F.array(parts))).select(
        "row_key", "lang", F.inline(F.array(measures))
    )

    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_rarer = F.col("n_rarer")
    letters = word_chars - n_rarer
    spaces = F.col("n_chars") - word_chars
    others = n_rarer - array_sum(F.col("rarer_counts"))
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return measured.select(
        "row_key",
        "lang",
        *BASE_METRICS,
        ((n_words < rules.min_words) | repetitive).alias("base_failed"),
        F.concat(F.array(letters, spaces, others), "rarer_counts").alias("char_counts"),
        F.concat(
            F.array(n_words - array_sum(F.col("common_counts"))), "common_counts"
        ).alias("word_counts"),
    )


def _count_occurrences(vocabulary: Column, text_words: Column) -> Column:
    """How often each word of the vocabulary occurs: by how much removing it shortens a listing of the words."""

    def count(listing: Column, word: Column) -> Column:
        entry = F.concat(F.lit(" "), word, F.lit(" "))
        removed = F.octet_length(listing) - F.octet_length(F.replace(listing, entry))
        return (removed / F.octet_length(entry)).cast("int")

    def listed(longest: Column) -> Column:
        short = F.filter(text_words, lambda word: F.octet_length(word) <= longest)
        return F.concat(F.lit(" "), F.concat_ws("  ", short), F.lit(" "))

    wanted = F.coalesce(vocabulary, F.array())
    listing = let(F.array_max(F.transform(wanted, F.octet_length)), listed)
    return let(
        listing, lambda bound: F.transform(wanted, lambda word: count(bound, word))
    )


def _count_repeated_words(text_words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    A window's hash is the exclusive or of its words' hashes, each shifted by its place. Two different
    windows share it with a chance of 2 ** -57 at most.
    """

    def doubled(hashes: Column, width: int) -> Column:
        count = F.size(hashes) - width
        firsts = F.slice(hashes, 1, count)
        seconds = F.slice(hashes, width + 1, count)
        return F.zip_with(
            firsts,
            seconds,
            lambda first, second: F.shiftleft(first, width).bitwiseXOR(second),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return (window.hash == F.get(ordered, place - 1).hash) | (
                window.hash == F.get(ordered, place + 1).hash
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        whole = F.lit(REPEAT_WINDOW)
        return array_sum(
            F.transform(
                starts,
                lambda start, place: F.least(F.get(starts, place + 1) - start, whole),
            )
        )

    def count(hashes: Column) -> Column:
        placed = F.transform(
            hashes,
            lambda each, start: F.struct(each.alias("hash"), start.alias("start")),
        )
        in_repeats = let(let(F.sort_array(placed), repeated_starts), covered)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), in_repeats
        ).otherwise(0)

    windows = F.transform(text_words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        windows = let(windows, lambda hashes: doubled(hashes, width))
    return F.when(F.size(text_words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)


def _build_reference_histograms(examples: DataFrame, rules: QualityRules) -> DataFrame:
    """For each language, the summed shares of its examples. Copies count once."""

    def millionths(histogram: str) -> Column:
        return let(
            F.greatest(array_sum(F.col(histogram)), F.lit(1)),
            lambda whole: F.transform(
                histogram,
                lambda count, place: F.struct(
                    F.lit(histogram).alias("histogram"),
                    place.alias("bin"),
                    F.floor(count * _MILLION / whole).alias("share"),
                ),
            ),
        )

    def in_bin_order(histogram: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("histogram") == histogram, F.struct("bin", "share"))
            )
        ).share

    return (
        examples.select("lang", "row_key.content", "char_counts", "word_counts")
        .distinct()
        .select(
            "lang",
            F.inline(F.concat(millionths("char_counts"), millionths("word_counts"))),
        )
        .groupBy("lang", "histogram", "bin")
        .agg(F.sum("share").alias("share"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= rules.min_reference_documents)
        .groupBy("lang")
        .agg(
            in_bin_order("char_counts").alias("char_reference"),
            in_bin_order("word_counts").alias("word_reference"),
        )
    )
