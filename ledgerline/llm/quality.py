"""Quality rules: n-gram log-likelihood ratio of trusted texts against the raw corpus.

Two multinomials over hashed n-grams are counted: one over the whole corpus, one over
trusted documents.  A document's score is the mean log ratio of its n-grams, so it does not
depend on length, and documents that read unlike the trusted ones fall below a fixed
threshold.  The n-grams are those of word endings (the last characters of each word, and
pairs of neighbouring endings): they are few enough to be counted well from a small trusted
set, in any language, and they expose symbol noise, shouting and table debris.

A few insults hardly move such a mean.  Whole words are therefore counted too, by the documents
that hold them: a word that many documents hold but hardly any trusted one is an avoided word,
and documents with more than a small share of avoided words are rejected as well.

Everything runs on built-in expressions.  Both models have a fixed number of buckets, so they are
small at every corpus size and travel inside the plan as constants.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import words_of

BUCKETS = 8192
ENDING = 3
#: Documents whose mean log ratio is below this are rejected.
THRESHOLD = -0.2
#: Whole words are counted in this many buckets.
WORD_BUCKETS = 1 << 18
#: A word is avoided if at least this many trusted documents should hold it, going by the corpus,
#: and at most this share of them does.
AVOIDED_LEAST, AVOIDED_PRESENT = 5, 0.1
#: Documents with a larger share of avoided words are rejected.
AVOIDED_SHARE = 0.005
#: At most this many trusted documents are used (those with the smallest hashed ids).
TRUSTED_LIMIT = 20_000
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def ngram_buckets(words: str) -> Column:
    """Hashed n-grams of an array column of words: every ending and every pair of neighbouring endings."""
    endings = F.transform(words, lambda w: F.xxhash64(F.substring(w, -ENDING, ENDING)))
    return F.transform(endings, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _pairs(single: str) -> Column:
    size = F.greatest(F.size(single) - 1, F.lit(0))
    following = F.slice(single, 2, size)
    return F.zip_with(
        F.slice(single, 1, size), following, lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int")
    )


def _with_grams(docs: DataFrame) -> DataFrame:
    """Adds ``_words``, ``_single`` and ``_pair``: the words and the buckets of their n-grams."""
    return (
        docs.withColumn("_words", words_of(F.col("text")))
        .withColumn("_single", ngram_buckets("_words"))
        .withColumn("_pair", _pairs("_single"))
    )


def _word_buckets(hashes: Column) -> Column:
    return F.transform(hashes, lambda h: F.pmod(h, F.lit(WORD_BUCKETS)).cast("int"))


def learned(docs: DataFrame, trusted: DataFrame) -> tuple[list[float], list[int]]:
    """Log ratio of each n-gram bucket, trusted documents against all, and the buckets of avoided words.

    ``trusted`` holds a column ``doc_id``.  The trusted counts are smoothed with one
    pseudo-count per bucket, spread like the corpus, so a bucket the trusted texts never
    touch gets a finite penalty that grows with the evidence.
    """
    known = (
        trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_LIMIT)
    )
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(known.withColumn("_trusted", F.lit(1))), "doc_id", "left"
    )
    # Word buckets follow the n-gram buckets; the last number stands once for every document.
    every = BUCKETS + WORD_BUCKETS
    held = F.array_distinct(_word_buckets(F.transform("_words", lambda w: F.xxhash64(w))))
    numbers = F.concat("_single", "_pair", F.transform(held, lambda b: b + BUCKETS), F.array(F.lit(every)))
    counts = (
        _with_grams(flagged).select("_trusted", F.explode(numbers).alias("bucket")).groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("target")).toPandas()  # at most every + 1 rows
    )
    grams, words = counts[counts["bucket"] < BUCKETS], counts[counts["bucket"].between(BUCKETS, every - 1)]
    raw_total, target_total = int(grams["raw"].sum()), int(grams["target"].sum())
    ratios = [0.0] * BUCKETS
    if not target_total:
        return ratios, []
    for bucket, n, n_target in grams.itertuples(index=False):
        raw = n / raw_total
        target = (n_target + BUCKETS * raw) / (target_total + BUCKETS)
        ratios[bucket] = math.log(target / raw)
    documents = counts[counts["bucket"] == every].iloc[0]
    expected = words["raw"] * (documents["target"] / documents["raw"])
    avoided = words[(expected >= AVOIDED_LEAST) & (words["target"] <= AVOIDED_PRESENT * expected)]
    return ratios, sorted(int(b) - BUCKETS for b in avoided["bucket"])


def _with_repeated_words(docs: DataFrame, windows: str) -> DataFrame:
    """Adds ``n_repeat_words``: words inside windows that occur at least twice, from the window hashes.

    The steps are columns of their own so that each is computed once; texts without a
    repeated window carry empty arrays through them.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.zip_with(
        F.slice("_placed", 1, F.greatest(F.size("_placed") - 1, F.lit(0))),
        F.slice("_placed", 2, F.size("_placed")),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
    covered = F.zip_with(
        "_starts", F.slice("_starts", 2, F.size("_starts")),
        lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))),
    )
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return (
        docs.withColumn("_placed", F.when(repeats, placed))
        .withColumn("_starts", F.when(F.col("_placed").isNotNull(), starts))
        .withColumn(
            "n_repeat_words",
            F.when(F.col("_starts").isNull(), F.lit(0))
            .otherwise(F.aggregate(covered, F.lit(0), lambda acc, x: acc + x)).cast("bigint"),
        )
    )


def _join_hashes(left: str, right: str, shift: int) -> Column:
    """Hash of each element of ``left`` with the one ``shift`` places further on in ``right``."""
    size = F.greatest(F.size(right) - shift, F.lit(0))
    return F.zip_with(F.slice(left, 1, size), F.slice(right, shift + 1, size), lambda a, b: F.xxhash64(a, b))


def score_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, carry: bool = False) -> DataFrame:
    """Word and repetition counts, log-likelihood score and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``.  A NULL or blank text has no
    words, so it fails the base rules; repeated rows are judged alike, one result each;
    further columns of either table are ignored.  Without trusted documents every score is 0 and no
    word is avoided.
    With ``carry``, a last column ``row`` holds the document's whole row.
    """
    carried = [F.struct("*").alias("row")] if carry else []
    ratios, avoided = learned(docs, trusted)
    weights = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<float>")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def gathered(buckets: str) -> Column:
        return F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + F.get(weights, b))

    # As text, because a list of columns takes long to build.
    n_avoided = f"size(filter(_hash, h -> pmod(h, {WORD_BUCKETS}) IN ({', '.join(f'{b}L' for b in avoided)})))" if avoided else "0"
    n_grams = F.size("_single") + F.size("_pair")
    counted = (
        _with_grams(docs.select("doc_id", "text", *carried))
        .withColumn("_hash", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_lines", lines)
        .select(
            "doc_id",
            F.size("_words").cast("bigint").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
            sum(
                F.octet_length(F.coalesce("text", F.lit("")))
                - F.octet_length(F.replace(F.coalesce("text", F.lit("")), F.lit(c), F.lit("")))
                for c in SYMBOLS
            ).cast("bigint").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            ((gathered("_single") + gathered("_pair")) / F.greatest(n_grams, F.lit(1))).alias("score"),
            F.expr(n_avoided).alias("_avoided"),
            "_hash",
            *(["row"] if carry else []),
        )
    )
    windows = _with_repeated_words(
        counted.withColumn("_two", _join_hashes("_hash", "_hash", 1))
        .withColumn("_four", _join_hashes("_two", "_two", 2))
        .withColumn("_five", _join_hashes("_four", "_hash", 4)),
        "_five",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    clean = (F.col("score") >= threshold) & (F.col("_avoided") <= AVOIDED_SHARE * F.col("n_words"))
    judged = windows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & clean)
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]
    # Through a generator, because a later filter on a result would otherwise be moved down
    # into the steps above and compute them all again.
    return judged.select("doc_id", F.inline(F.array(F.struct(*results))), *(["row"] if carry else []))
