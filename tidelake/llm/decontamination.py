"""Test passages that occur in training documents, found in a positional index of words.

The index holds one posting (document, word, position) for each word that the tests use.
A window of a test text is looked up by its two rarest words: moved back by the place of
the word in the window, their postings must meet at the same position. Only where they
do is the passage itself compared, word by word. All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast
from tidelake.llm.storage import stored

# Words are runs of digits, the letters a to z and all characters beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Capitals that lower() changes, but that stay as they are here.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"
# Tests with more different words than this are searched in an index of all words.
VOCABULARY_ROWS = 2_000_000
POSITION_BLOCK = 64


def split_words(text: Column) -> Column:
    """The words of ``text``, A to Z in lower case, between two empty strings.

    So word i is element i, counted from 0, and a null text has no word.
    """
    text = F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" "))
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.when(text.rlike(OTHER_CAPITALS), plain).otherwise(F.lower(text)), BREAKS)


def passage_windows(tests: DataFrame, words: int) -> DataFrame:
    """item_id, phrase and phrase_id for every run of ``words`` words; a shorter text is one run."""
    texts = tests.select("item_id", split_words(F.col("text")).alias("words")).withColumn("n", F.size("words") - 2)
    starts = F.sequence(F.lit(2), F.greatest(F.lit(2), F.col("n") - words + 2))
    runs = texts.where("n > 0").select("item_id", "words", "n", F.explode(starts).alias("start"))
    phrases = runs.select("item_id", F.slice("words", F.col("start"), F.least("n", F.lit(words))).alias("phrase"))
    return phrases.distinct().withColumn("phrase_id", F.xxhash64("phrase"))


def index_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Stored postings (doc_id, document, word, position) of the words in ``windows``.

    Words are hashed, and ``document`` is a hash of id and text. The empty words around
    each text are indexed too: a document has postings at 0 and after its last word.
    """
    empty = docs.sparkSession.range(1).select(F.lit("").alias("word"))
    used = windows.select(F.explode("phrase").alias("word")).union(empty).select(F.xxhash64("word").alias("word")).distinct()
    places = F.posexplode(split_words(F.col("text"))).alias("position", "word")
    postings = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"), places)
    postings = postings.withColumn("word", F.xxhash64("word"))
    if used.limit(VOCABULARY_ROWS + 1).count() <= VOCABULARY_ROWS:
        postings = postings.join(F.broadcast(used), "word", "left_semi")
    return stored(postings.select("doc_id", "document", "word", "position"), "word-postings")


def rarest_words(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """phrase_id with its two rarest words, each with its place, for windows whose words all occur."""
    counts = postings.groupBy("word").agg(F.count("*").alias("n"))
    phrases = windows.select("phrase_id", "phrase").distinct()
    words = phrases.select("phrase_id", F.size("phrase").alias("size"), F.posexplode("phrase").alias("place", "word"))
    known = words.withColumn("word", F.xxhash64("word")).join(counts, "word")
    ordered = F.array_sort(F.collect_list(F.struct("n", "place", "word"))).alias("words")
    found = known.groupBy("phrase_id", "size").agg(ordered).where(F.size("words") >= F.col("size"))
    return found.select("phrase_id", F.col("words")[0].alias("first"), F.element_at("words", F.least("size", F.lit(2))).alias("second"))


def _meeting_places(postings: DataFrame, windows: DataFrame, slack: int) -> DataFrame:
    """(document, phrase_id, at) where the two rarest words of a window lie in their places,
    up to ``slack`` words; ``at`` is the window's start by its rarest word."""
    rarest = stored(rarest_words(postings, windows), "rarest-words")

    def starts(which: str) -> DataFrame:
        lead = rarest.select("phrase_id", F.col(f"{which}.word").alias("word"), F.col(f"{which}.place").alias("place"))
        return postings.join(bounded_broadcast(lead), "word").select("document", "phrase_id", (F.col("position") - F.col("place")).alias("at"))

    block = lambda at: F.floor(at / POSITION_BLOCK)
    first = starts("first").distinct().withColumn("block", block(F.col("at")))
    second = starts("second").withColumnRenamed("at", "other")
    around = F.array_distinct(F.array(block(F.col("other") - slack), block(F.col("other") + slack)))
    second = second.withColumn("block", F.explode(around))
    near = (F.abs(F.col("at") - F.col("other")) <= slack) & (F.col("at") > -slack)
    return first.join(second, ["document", "phrase_id", "block"]).where(near).select("document", "phrase_id", "at").distinct()


def find_passages(docs: DataFrame, postings: DataFrame, windows: DataFrame, slack: int = 2) -> DataFrame:
    """Where windows of the tests occur: doc_id, document, item_id, start, n_words, exact.

    ``exact`` marks an equal run of words. Otherwise each word of the window lies at most
    ``slack`` words from its place, counted from the window's rarest word. ``start`` is the
    position of the window's first word, from 1.
    """
    places = stored(_meeting_places(postings, windows, slack), "meeting-places")
    per_document = places.groupBy("document").agg(F.collect_list(F.struct("phrase_id", "at")).alias("places"))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document")).distinct()
    longest = windows.agg(F.max(F.size("phrase"))).first()[0] or 1
    pad = F.array_repeat(F.lit(""), 2 * slack)  # so that every place has its full surroundings
    words = texts.join(bounded_broadcast(per_document), "document").select(
        "doc_id", "document", "places", F.concat(pad, split_words(F.col("text")), pad).alias("words")
    )

    def surroundings(place: Column) -> Column:
        around = F.slice("words", place["at"] + slack + 1, F.lit(longest + 2 * slack))
        return F.struct(place["phrase_id"].alias("phrase_id"), place["at"].alias("start"), around.alias("around"))

    met = words.select("doc_id", "document", F.explode(F.transform("places", surroundings)).alias("met")).select("doc_id", "document", "met.*")
    found = met.join(bounded_broadcast(windows), "phrase_id")
    size = F.size("phrase")
    in_place = lambda i: F.array_contains(F.slice("around", i + 1, F.lit(2 * slack + 1)), F.get("phrase", i))
    found = found.withColumn("exact", F.slice("around", F.lit(slack + 1), size) == F.col("phrase"))
    near = F.forall(F.sequence(F.lit(0), size - 1), in_place)
    return found.where(F.col("exact") | near).select("doc_id", "document", "item_id", "start", size.alias("n_words"), "exact")


def contamination(docs: DataFrame, tests: DataFrame, window: int = 10, slack: int = 2) -> DataFrame:
    """Per document, how much of it stands in a test.

    ``docs`` has doc_id and text, ``tests`` item_id and text; other columns are ignored.
    Returns doc_id, n_words, n_hit (words inside an equal run of ``window`` test words, or
    inside an equal whole test of fewer words), items (sorted ids of the tests that such runs
    come from) and near_items (tests with a window whose words all lie up to ``slack`` words
    from their places, and no equal run). Texts that are null or have no words have no hits.
    Rows that repeat both id and text count once; rows that share only the id stay apart.
    """
    windows = stored(passage_windows(tests, window), "test-windows")
    postings = index_words(docs, windows)
    ends = postings.where(F.col("word") == F.xxhash64(F.lit("")))
    lengths = ends.groupBy("document", "doc_id").agg((F.max("position") - 1).cast("long").alias("n_words"))

    found = stored(find_passages(docs, postings, windows, slack), "test-passages")
    runs = found.where("exact").select("document", "start", (F.col("start") + F.col("n_words")).alias("end")).distinct()
    earlier = Window.partitionBy("document").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = runs.withColumn("new", F.greatest(new, F.lit(0))).groupBy("document").agg(F.sum("new").alias("n_hit"))

    per_item = found.groupBy("document", "item_id").agg(F.bool_or("exact").alias("exact"))
    ids = lambda exact: F.array_sort(F.collect_list(F.when(F.col("exact") == exact, F.col("item_id"))))
    items = per_item.groupBy("document").agg(ids(True).alias("items"), ids(False).alias("near_items"))
    none = F.array().cast(items.schema["items"].dataType)
    return (
        lengths.join(items.join(hits, "document", "left"), "document", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    )
