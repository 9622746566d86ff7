"""Quality rules: repetition, length, and divergence from the usual make-up of a language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import bound, free_name, split_words
from ledgerline.llm.storage import stored

# Everyday words of each language, most frequent first.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "as", "with", "be"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "una"],
}
# Character classes besides small letters; what no class matches counts with those.
CHAR_CLASSES = {
    "blank": r"[\x20\x09-\x0D]",
    "capital": r"\p{Lu}",
    "digit": r"[0-9]",
    "point": r"[.,;:!?'()\"-]",
    "sign": r"[#*$%&|<>@/\\_=+~^{}\[\]`]",
}
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Shorter texts stray from the average by chance; they are not compared.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 50
# Largest mean of the two distances that passes, plus what chance may add in a text of n words: CHANCE / n.
MAX_DISTANCE = 0.18
# Largest distance by character class alone, for languages without a word list.
MAX_CHAR_DISTANCE = 0.18
# Stands for all languages together.
ANY = "*"
CHANCE = 3.0


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the list."""
    none = F.array().cast("array<bigint>")

    def again(ordered: Column) -> Column:
        """Starts, in order, of the windows whose hash has a neighbour of the same value."""
        marked = F.transform(
            ordered,
            lambda x, k: F.when(
                ((k > 0) & (F.get(ordered, k - 1).hash == x.hash)) | (F.get(ordered, k + 1).hash == x.hash), x.start
            ),
        )
        return F.array_sort(F.array_compact(marked))

    def covered(starts: Column) -> Column:
        """Words in the union of the windows at the sorted ``starts``."""
        steps = F.transform(starts, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda n, step: n + step)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        # Most texts repeat no window and need no sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(
            bound(bound(ordered, again), covered)
        )

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width))
        return F.coalesce(F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])), none)

    return bound(words, lambda w: bound(hashes(w), count))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def occurrences(text: Column, pattern: str) -> Column:
    """How often a pattern of one character occurs."""
    return F.size(F.split(text, pattern, -1)) - 1


def text_counts(text: Column, lang: Column) -> Column:
    """All counts that the rules need, from one reading of the text.

    ``chars`` follows CHAR_CLASSES, with all other characters last; ``common`` follows
    COMMON_WORDS of the language, with all other words last (null for other languages).
    """
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    any_common = sorted({w for v in COMMON_WORDS.values() for w in v})

    def of_words(w: Column) -> Column:
        def histogram(found: Column) -> Column:
            listed = F.transform(lists[lang], lambda c: F.size(F.filter(found, lambda x: x == c)))
            rest = F.size(w) - F.aggregate(listed, F.lit(0), lambda a, b: a + b)
            return F.concat(listed, F.array(rest))

        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"),
            bound(F.filter(w, lambda x: x.isin(any_common)), histogram).alias("common"),
        )

    def of_rest(rest: Column) -> Column:
        counts = [occurrences(rest, p) for p in CHAR_CLASSES.values()]
        return F.struct(F.array(*counts).alias("classes"), occurrences(rest, SYMBOLS).cast("bigint").alias("n_symbols"))

    def of_text(t: Column) -> Column:
        # Small letters are most of a text; without them each further count is quick.
        return F.struct(
            bound(split_words(t), of_words).alias("words"),
            bound(F.regexp_replace(t, "[a-z]+", ""), of_rest).alias("rest"),
            F.length(t).alias("length"),
            repeated_lines(t).alias("n_dup_lines"),
        )

    return bound(F.coalesce(text, F.lit("")), of_text)


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two lists of counts; null if a list is null or sums to 0."""

    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return bound(total, lambda n: F.transform(counts, lambda x: F.when(n > 0, x / n)))

    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.when(x.isNotNull(), 0.0))

    terms = F.zip_with(shares(p), shares(q), lambda x, y: (term(x, y) + term(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Judge every document and return one row for each, in any order.

    Base rules reject fewer than MIN_WORDS words, or over MAX_REPEATED_PERCENT per cent of words in
    repeated windows of WINDOW words. The others are compared with their language:
    the make-up of a text by character class and by everyday word against that of all texts
    of the language, by Jensen-Shannon distance. Texts in other languages, or in none, are compared by character
    class alone, with the texts of all languages. Texts below the minimum lengths pass. A null text has no words and fails.

    Returns the input's columns except ``text``, then the counts, ``char_distance``, ``word_distance``,
    ``base_failed`` and ``kept``; input columns of these names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance", "word_distance", "base_failed", "kept"]
    names: list[str] = []
    for stem in ("_counts", "_chars", "_common", "_lang", "_all_chars", "_all_common"):
        names.append(free_name(docs, stem, names))
    counts, chars, common, lang, all_chars, all_common = names
    others = [c for c in docs.columns if c != "text" and c not in made]
    counted = docs.select(*others, F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise(ANY).alias(lang), text_counts(F.col("text"), F.col("lang")).alias(counts))
    classes, blanks = F.col(f"{counts}.rest.classes"), F.get(F.col(f"{counts}.rest.classes"), F.lit(0))
    small = F.col(f"{counts}.length") - F.aggregate(classes, F.lit(0), lambda a, b: a + b)
    facts = stored(
        counted.select(
            *others,
            lang,
            F.col(f"{counts}.words.n_words").alias("n_words"),
            (F.col(f"{counts}.length") - blanks).cast("bigint").alias("word_chars"),
            F.col(f"{counts}.rest.n_symbols").alias("n_symbols"),
            F.col(f"{counts}.n_dup_lines").alias("n_dup_lines"),
            F.col(f"{counts}.words.n_repeat_words").alias("n_repeat_words"),
            F.concat(classes, F.array(small)).alias(chars),
            F.col(f"{counts}.words.common").alias(common),
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))

    compared = ~failed & (F.col("n_words") >= MIN_WORDS_COMPARED) & (F.col("word_chars") >= MIN_CHARS_COMPARED)

    def summed(column: str, n: int) -> Column:
        return F.array(*[F.sum(F.get(F.col(column), F.lit(i))).cast("double") for i in range(n)])

    def measured(usual_of: DataFrame) -> DataFrame:
        """``facts`` with distances from the languages' totals over ``usual_of`` (one row for each word list, one for all texts)."""
        own_and_any = F.explode(F.array_distinct(F.array(F.col(lang), F.lit(ANY)))).alias(lang + "of")
        usual = (
            usual_of.filter(compared)
            .select(own_and_any, chars, common)
            .groupBy(lang + "of")
            .agg(
                summed(chars, len(CHAR_CLASSES) + 1).alias(all_chars),
                summed(common, len(COMMON_WORDS["en"]) + 1).alias(all_common),
            )
        )
        return (
            facts.join(F.broadcast(usual), F.col(lang) == F.col(lang + "of"), "left")
            .withColumn("char_distance", F.when(compared, distance(F.col(chars), F.col(all_chars))))
            .withColumn("word_distance", F.when(compared & F.col(common).isNotNull(), distance(F.col(common), F.col(all_common))))
            .drop(lang + "of", all_chars, all_common)
        )

    both = (F.col("char_distance") + F.col("word_distance")) / 2 > MAX_DISTANCE + CHANCE / F.col("n_words")
    strange = F.when(F.col(lang) == ANY, F.col("char_distance") > MAX_CHAR_DISTANCE + CHANCE / F.col("n_words")).otherwise(both)
    # Junk bends the totals towards itself, so they are taken again without what strays from the first ones.
    first = measured(facts)
    return (
        measured(first.filter(~F.coalesce(strange, F.lit(False))).drop("char_distance", "word_distance"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~F.coalesce(strange, F.lit(False)))
        .select(*others, *made)
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep.

    Verdicts depend on the text and its language alone, so they are joined back by these.
    """
    text, lang = free_name(docs, "_text"), free_name(docs, "_language")
    by = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    keyed = docs.select(by.alias("text_digest"), "text", "lang")
    bad = judged_documents(keyed).filter(~F.col("kept")).select(F.col("text_digest").alias(text), F.col("lang").alias(lang)).distinct()
    return docs.join(bad, (by == F.col(text)) & F.col("lang").eqNullSafe(F.col(lang)), "left_anti")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judged_documents(docs).drop("lang")
