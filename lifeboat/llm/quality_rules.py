"""Rule-based quality filter with distribution divergence.

Hard rules count words, symbols, repeated lines and repeated three-word windows. A document that
passes them is compared with its language: the Jensen-Shannon distance between its shares of
character classes, and of common words, and those of all documents of the same language. Which words
are common in a language is learned from its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging
from lifeboat.llm.text import SPACES, without_spaces, words

SYMBOLS = r"#*$%&|<>"

#: Character classes of the histogram; characters in none of them are the last class.
CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{N}", r"[.,;:?'\"()-]", r"[!]", f"[{SYMBOLS}]")

#: So many words of each language, those found in most of its documents, are its common words.
COMMON_WORDS = 15

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A histogram is judged only from this many characters or words on; shorter texts scatter too much.
MIN_CHARS = 200
MIN_COMPARED_WORDS = 100
MAX_CLASS_DISTANCE = 0.30
#: Share of the distance that a text without any common word has from the same language.
MAX_WORD_SHARE = 0.85
#: The word distance rejects only texts in which the language has this many common words on average. Where
#: they are rarer, as in languages with few documents, good texts lack them too.
MIN_EXPECTED_COMMON = 12


def _window_hashes(tokens: str, width: int) -> Column:
    """One hash for each run of ``width`` neighbouring words of the array column ``tokens``."""
    starts = F.sequence(F.lit(0), F.size(tokens) - width)
    window = lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)])
    return F.when(F.size(tokens) >= width, F.transform(starts, window))


def _covered(places: Column, width: int) -> Column:
    """Number of words in windows of ``width`` words that start at the sorted ``places``."""
    step = lambda done, place: F.struct(
        (done["words"] + place + width - F.greatest(place, done["end"])).alias("words"), (place + width).alias("end")
    )
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(places, start, step, lambda done: done["words"])


def with_repeated_words(df: DataFrame, tokens: str, out: str, width: int = 3) -> DataFrame:
    """Add ``out``: how many words of the array column ``tokens`` lie in a window found twice or more.

    Window hashes are sorted with their places, and equal neighbours are repeats; documents whose
    hashes are all different skip the sort.
    """
    sorted_hashes = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    near = lambda i: F.get("_sorted", i)["hash"]
    repeats = F.filter("_sorted", lambda x, i: (
        F.coalesce(x["hash"] == F.when(i > 0, near(i - 1)), F.lit(False)) | F.coalesce(x["hash"] == near(i + 1), F.lit(False))
    ))
    return (
        df.withColumn("_hashes", _window_hashes(tokens, width))
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), sorted_hashes))
        .withColumn("_places", F.sort_array(F.transform(repeats, lambda x: x["place"])))
        .withColumn(out, F.coalesce(_covered(F.col("_places"), width), F.lit(0)).cast("long"))
        .drop("_hashes", "_sorted", "_places")
    )


def common_words(docs: DataFrame) -> DataFrame:
    """The common words of every language: ``word_lang``, the array ``common_words`` and ``longest``, the bytes of the longest.

    Takes ``tokens`` and ``lang``. A word counts once for each document, so that one document can't
    make it common by repeating it; ties go to the smaller word.
    """
    found = docs.select("lang", F.explode(F.array_distinct("tokens")).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
    return top.groupBy(F.col("lang").alias("word_lang")).agg(
        F.sort_array(F.collect_list("word")).alias("common_words"), F.max(F.octet_length("word")).alias("longest"))


def _word_histogram(tokens: str, common: str, longest: str) -> Column:
    """Occurrences of each word of the array column ``common`` in ``tokens``, then of all other words.

    Each common word is written as one letter of a string, and letters are counted by deletion. Only
    words of at most ``longest`` bytes are looked up; those not found are written as a space.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[:COMMON_WORDS]
    letter = lambda w: F.substring(F.lit(" " + letters), F.array_position(common, w).cast("int") + 1, F.lit(1))
    short = F.filter(tokens, lambda w: F.octet_length(w) <= F.col(longest))
    written = F.coalesce(F.replace(F.array_join(F.transform(short, letter), ""), F.lit(" "), F.lit("")), F.lit(""))
    counts = lambda s: F.array(*[F.length(s) - F.length(F.replace(s, F.lit(x), F.lit(""))) for x in letters], F.size(tokens) - F.length(s))
    return F.get(F.transform(F.array(written), counts), 0)


def _class_histogram(flat: str) -> Column:
    """Characters of each class in a text without white space, counted by deleting class after class."""
    rest, lengths = F.col(flat), [F.length(flat)]
    for pattern in CLASSES:
        rest = F.regexp_replace(rest, f"{pattern}+", "")
        lengths.append(F.length(rest))
    return F.array(*[a - b for a, b in zip(lengths, lengths[1:])], lengths[-1])


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, so 0 to 1) between two arrays of counts; null if one sums to 0."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    shares = lambda x: F.get(F.transform(F.array(total(x)), lambda t: F.transform(x, lambda v: v / F.nullif(t, F.lit(0.0)))), 0)
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(shares(p), shares(q), lambda a, b: F.when(a.isNotNull() & b.isNotNull(), part(a, b) + part(b, a)))
    return F.sqrt(F.when(total(terms) < 0, 0.0).otherwise(total(terms) / 2))


def _common_share(counts: Column) -> Column:
    """Share of common words in a histogram of them."""
    return 1 - F.element_at(counts, -1) / F.nullif(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))


def _references(rows: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Summed histograms of each language's documents that pass the hard rules.

    ``bare_distance`` is how far a text without common words is from the language's.
    """
    sums = [F.array(*[F.sum(F.get(name, i)).cast("double") for i in range(n)]).alias(f"{name}_of_lang") for name, n in sizes.items()]
    bare = F.array(*[F.lit(0.0)] * (sizes["common"] - 1), F.lit(1.0))
    return (
        rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("_lang")).agg(*sums)
        .withColumns({"bare_distance": jensen_shannon(bare, F.col("common_of_lang")), "common_share": _common_share(F.col("common_of_lang"))})
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by hard rules and by its distance from its language.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. Returns one row for each input
    row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance, word_distance and kept.

    A document fails the hard rules with fewer than 50 words, or if over half of its words lie in
    repeated three-word windows. Distances are null, and do not reject, for texts under the minimum
    lengths. The limit of the word distance follows from the language: a text without its common words
    is beyond it. A language's common words are those found in most of its documents. Null and empty texts have no words and fail. Null languages form a group of their own.
    Repeated rows get equal results; an empty table gives an empty result.
    """
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    read = docs.select(
        "doc_id", "lang", words(F.col("text")).alias("tokens"), without_spaces(F.col("text")).alias("flat"),
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), has_word).alias("lines"),
    )
    staging = Staging(docs.sparkSession)
    # Written first: Spark then knows how small the table is, and leaves the texts where they are.
    learned = staging.write(common_words(read.select("lang", "tokens")).coalesce(1))
    read = read.join(learned, F.col("lang").eqNullSafe(F.col("word_lang")), "left")
    counted = with_repeated_words(read, "tokens", "n_repeat_words").select(
        "doc_id", "lang", F.size("tokens").cast("long").alias("n_words"), F.length("flat").cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        _class_histogram("flat").alias("classes"), _word_histogram("tokens", "common_words", "longest").alias("common"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = staging.write(counted.withColumn("base_failed", failed))
    references = _references(rows, {"classes": len(CLASSES) + 1, "common": COMMON_WORDS + 1})
    distance = lambda name: jensen_shannon(F.col(name).cast("array<double>"), F.col(f"{name}_of_lang"))
    class_distance = F.when(F.col("word_chars") >= MIN_CHARS, distance("classes"))
    word_distance = F.when(F.col("n_words") >= MIN_COMPARED_WORDS, distance("common"))
    far_words = (F.col("word_distance") > MAX_WORD_SHARE * F.col("bare_distance")) & (F.col("n_words") * F.col("common_share") >= MIN_EXPECTED_COMMON)
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | F.coalesce(far_words, F.lit(False))
    return (
        rows.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumns({"class_distance": class_distance, "word_distance": word_distance})
        .select(
            "doc_id", "n_words", "word_chars", F.get("classes", len(CLASSES) - 1).cast("long").alias("n_symbols"),
            "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance",
            (~F.col("base_failed") & ~far).alias("kept"),
        )
    )
