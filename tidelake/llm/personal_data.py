"""Personal data in texts: exact patterns, and further spans chosen by boosted trees.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by their
patterns. Generators then propose every other word with a digit or an at sign, every
assignment to a word like "password", and numbers and account numbers written in groups;
the proposals may overlap. Gradient-boosted trees
score them by format and context, a threshold set on held-out rows decides, and of
overlapping spans the best score stays. The trees are turned into a column expression,
so documents are scored where they are read: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.columns import keeps_underscored

# The look-behinds start a match only where a run of its characters starts (or the match
# before ended), and possessive repeats never step back: both save time on long texts and
# leave the matches as they are.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:\x20?[0-9]|-?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "word": r"(?<!\S)(?=\S*?[0-9@])\S++",
    "assignment": r"(?i)\b(?:password|passwd|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key)\s?[:=]\s?\S++|(?i)\bbearer\s\S++",
    "number": r"(?<![\w.,/-])\(?[0-9]{2,5}\)?(?:[\x20/-][0-9]{2,5}){1,4}(?![\w/-]|[.,][0-9])",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?\b",
}
CONTEXT_CHARS = 24
SPAN = "array<struct<start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches as (start, end, value), in code points.

    The pieces between matches and the matches follow each other, so places are sums of lengths.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["m"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["m"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    found = F.aggregate(pieces, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit holds: every second digit from the right is doubled."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: ~part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind; a match that fails its check is dropped, not searched again."""
    return F.filter(find_spans(text, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))


def span_features(value: Column, before: Column) -> list[Column]:
    """Format and context of a proposal, as numbers."""
    size = F.greatest(F.length(value), F.lit(1)).cast("double")
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    return [
        size,
        count("[^0-9]"),
        count("[^0-9]") / size,
        count("[^A-Z]") / size,
        count("[^a-z]") / size,
        count("[^@]"),
        count("[^.]"),
        count("[^=:]"),
        # changes between letters and digits: many in keys and tokens, few in words and dates
        F.size(F.regexp_extract_all(value, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]"), F.lit(0))).cast("double"),
        F.length(F.regexp_extract(value, "[A-Za-z0-9]{12,}", 0)).cast("double"),
        F.concat(before, value).rlike("(?i)password|passwd|pwd|passphrase|secret|token|key|bearer").cast("double"),
        # a named secret whose value is no plain word
        F.concat(before, value).rlike(r"(?i)(?:password|passwd|pwd|passphrase|secret|token|key|bearer)[\s:=\"']+\S*[0-9]").cast("double"),
        before.rlike(r"(?i)version|license|page|chapter|figure|table|section|[$€£]\s?$").cast("double"),
        before.rlike(r"(?i)\b(?:tel|telephone|phone|fax|call|mobile|iban|account|ssn)\b\W*(?:\w+\W+)?$").cast("double"),
        # digests and catalogue numbers, which name a thing and no person
        before.rlike(r"(?i)\b(?:commit|revision|sha-?[0-9]*|md5|hash|checksum|digest|u?uid|isbn|issn|doi)\b").cast("double"),
        F.concat(before, value).rlike(r"://[^\s/:@]*:[^\s/@]+@").cast("double"),
        value.rlike(r"^\W*[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2}").cast("double"),
        F.size(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))).cast("double"),
        # prefixes that services put before the keys they issue
        value.rlike(r"^\W*(?:sk|pk|rk|gh[opsu]|glpat|xox[abp])[-_]").cast("double"),
    ]


def example_spans(spark: SparkSession, rows: int = 8000, seed: int = 11) -> DataFrame:
    """Made-up proposals in common formats: id, format, value, before and label (1: personal or secret).

    Half are keys, passwords, tokens, accounts, telephone numbers and addresses; half are dates, prices,
    versions, digests, catalogue numbers and plain numbers, which texts hold for everybody.
    """
    hashed = lambda n: F.sha2(F.concat_ws("-", F.lit(seed), F.lit(n), "id"), 256)
    number = lambda n, most: F.pmod(F.xxhash64(F.lit(seed), F.lit(n), "id"), F.lit(most))
    cut = lambda n, least, most: F.substring(hashed(n), F.lit(1), (number(n + 50, most - least + 1) + least).cast("int"))
    one_of = lambda n, *values: F.element_at(F.array(*[F.lit(v) for v in values]), (number(n, len(values)) + 1).cast("int"))
    letters = lambda n, least, most: F.translate(cut(n, least, most), "0123456789", "etaoinshrd")
    upper = lambda n, least, most: F.translate(cut(n, least, most), "0123456789abcdef", "AKQZ5XWTLRBC2D7E")
    digits = lambda n, size: F.lpad(number(n, 10**size).cast("string"), size, "0")
    joined = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    text = ("in the ", "see ", "of about ", "on ", "", "and ")
    private = {
        "access key": (("key ", *text), joined("AKIA", upper(1, 16, 24))),
        "password": (text, joined("password=", cut(2, 8, 24))),
        "quoted token": (text, joined('token = "', cut(3, 20, 48), '"')),
        "quoted key": (("key = ", "api_key: ", "secret "), joined('"', cut(4, 32, 64), '"')),
        "service key": (("key ", *text), joined("sk-", cut(5, 24, 48))),
        "secret": (text, joined("secret: ", cut(6, 10, 32))),
        "bearer token": (("Authorization: ", *text), joined("Bearer ", letters(7, 4, 9), upper(8, 12, 24), one_of(37, "", "."), cut(38, 4, 20))),
        "connection string": (text, joined(one_of(9, "postgres", "mysql", "amqp", "redis"), "://", letters(10, 4, 8), ":", cut(11, 6, 16), "@", letters(12, 2, 9), ":", digits(13, 4), "/", letters(14, 3, 8))),
        "national id": (("ssn ", *text), joined(digits(15, 3), "-", digits(16, 2), "-", digits(17, 4))),
        "local address": (text, joined(letters(18, 4, 9), "@localhost")),
        "account": (("IBAN ", "account ", *text), joined(one_of(19, "DE", "FR", "GB", "ES", "NL"), digits(20, 2), digits(21, 9), digits(22, 9))),
        "account in groups": (("IBAN ", "to account ", *text), joined(one_of(23, "DE", "FR", "IT", "AT"), digits(24, 2), *[p for n in range(25, 29) for p in (" ", digits(n, 4))], " ", digits(29, 2))),
        "telephone": (("call ", "Tel. ", "phone: ", "my mobile is "), joined(digits(30, 3), one_of(31, "-", " "), digits(32, 3), "-", digits(33, 4))),
        "telephone with area": (("call ", "Tel.: ", "phone ", "fax "), joined("(0", digits(34, 2), ") ", digits(35, 4), one_of(36, "-", " "), digits(37, 4))),
    }
    public = {
        "date": (text, F.format_string("%04d-%02d-%02d", number(111, 130) + 1900, number(112, 12) + 1, number(113, 28) + 1)),
        "section": (("version ", "section ", *text), F.format_string("%d.%d.", number(114, 20), number(115, 20))),
        "plain number": (("page ", *text), joined(number(116, 3000).cast("string"), ".")),
        "thousands": (("$", *text), F.format_string("%d,%03d", number(117, 999), number(118, 1000))),
        "thousands with blanks": (text, joined((number(119, 99) + 10).cast("string"), " ", digits(120, 3), one_of(121, "", " 000"))),
        "measure": (text, joined(number(122, 400).cast("string"), one_of(123, "th", "km", "kg", "%", "nd", "px"))),
        "time": (text, F.format_string("%02d:%02d", number(124, 24), number(125, 60))),
        "year": (text, F.format_string("(%d)", number(126, 2100))),
        "years": (text, joined((number(127, 200) + 1800).cast("string"), one_of(128, "-", "/", " "), (number(129, 200) + 1800).cast("string"))),
        "name with number": (("key ", *text), joined(letters(130, 3, 9), number(131, 100).cast("string"))),
        "repeated digit": (text, F.repeat(number(132, 10).cast("string"), (number(133, 30) + 1).cast("int"))),
        "web address": (text, joined("https://www.", letters(134, 5, 12), ".example/", number(135, 3000).cast("string"))),
        "file name": (text, joined(letters(136, 6, 14), "-", number(137, 3000).cast("string"), ".html")),
        "digest": (("commit ", "sha256 ", "md5: ", "revision ", *text), F.substring(hashed(138), F.lit(1), one_of(139, 7, 12, 32, 40, 64))),
        "uuid": (("uuid ", "id ", *text), F.regexp_replace(F.substring(hashed(140), 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")),
        "book number": (("ISBN ", "isbn: ", *text), joined("978-", number(141, 9).cast("string"), "-", digits(142, 2), "-", digits(143, 6), "-", number(144, 10).cast("string"))),
        "setting in words": (text, joined(one_of(145, "token: ", "password = ", "secret: ", "bearer "), F.regexp_replace(letters(146, 2, 9), "[^a-z]", "e"))),
    }

    def pick(formats: dict, n: int) -> Column:
        rows = [F.struct(F.lit(name).alias("format"), value.alias("value"), one_of(n + 1, *before).alias("before")) for name, (before, value) in formats.items()]
        return F.element_at(F.array(*rows), (number(n, len(rows)) + 1).cast("int"))

    label = (F.col("id") % 2).cast("int")
    picked = F.when(label == 1, pick(private, 200)).otherwise(pick(public, 210))
    return spark.range(0, rows, 1, 1).select("id", picked.alias("row"), label.alias("label")).select("id", "row.*", "label")


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested tuples (feature, threshold, left, right) or a leaf value."""

    trees: list
    weights: list[float]
    threshold: float

    def used(self) -> set[int]:
        """The features that any tree asks for."""

        def below(node) -> set[int]:
            return {node[0]} | below(node[2]) | below(node[3]) if isinstance(node, tuple) else set()

        return set().union(*map(below, self.trees))

    def score(self, features: list[Column]) -> Column:
        """Probability that a proposal is personal data."""

        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

        total = reduce(lambda a, b: a + b, [value(t) * w for t, w in zip(self.trees, self.weights, strict=True)])
        return 1 / (1 + F.exp(-2 * total))


def _nodes(node):
    """A fitted tree's nodes as tuples."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nodes(node.leftChild()), _nodes(node.rightChild())


def fit_span_model(examples: DataFrame, precision: float = 0.99, trees: int = 12, depth: int = 3) -> SpanModel:
    """Fits the trees on three quarters of ``examples`` (value, before, label, id).

    The threshold is the lowest score from which on at least ``precision`` of the other
    quarter is labelled 1, and never below one half.
    """
    names = [f"f{i}" for i in range(len(span_features(F.lit(""), F.lit(""))))]
    features = span_features(F.col("value"), F.col("before"))
    rows = examples.select("id", "label", *[f.alias(n) for f, n in zip(features, names, strict=True)])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    fitted = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, maxBins=32, stepSize=0.3, seed=7).fit(rows.where("id % 8 < 6"))
    held = fitted.transform(rows.where("id % 8 >= 6")).select("label", F.round(vector_to_array("probability")[1], 2).alias("score"))
    counts = held.groupBy("score").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    threshold, good, n = 1.0, 0, 0
    for row in counts:
        good, n = good + row["good"], n + row["n"]
        if good >= precision * n:
            threshold = row["score"]
    return SpanModel([_nodes(t._call_java("rootNode")) for t in fitted.trees], list(fitted.treeWeights), max(0.5, threshold - 0.005))


def _without_overlap(spans: Column) -> Column:
    """Of overlapping spans, the one with the higher score, then the longer; by start."""
    kind = "array<struct<start:int,end:int,score:double>>"

    def add(kept: Column, span: Column) -> Column:
        last = F.element_at(kept, -1)
        better = F.struct(span["score"], span["end"] - span["start"]) > F.struct(last["score"], last["end"] - last["start"])
        one = F.array(span)
        return (
            F.when((F.size(kept) == 0) | (F.try_element_at(kept, F.lit(-1))["end"] <= span["start"]), F.concat(kept, one))
            .when(better, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), one))
            .otherwise(kept)
        )

    return F.aggregate(F.array_sort(spans.cast(kind)), F.array().cast(kind), add)


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with the given spans as blanks of the same length."""

    def add(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        parts = F.array(F.substring(text, done["at"] + 1, start - done["at"]), F.repeat(F.lit(" "), F.greatest(span["end"] - start, F.lit(0))))
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["parts"], parts).alias("parts"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(F.array_sort(spans), empty, add, rest))


@keeps_underscored
def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with an array of (start, end, value) for each pattern kind, and ``other``: (start, end, score).

    Spans count code points, the end exclusive. ``other`` holds what the model adds; it never
    overlaps a pattern's span. Null texts count as empty and give empty arrays; all rows and
    columns stay, but input columns named like a kind or ``other`` are replaced.
    """
    kinds = list(PATTERNS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    some = F.when(text.rlike("[0-9@=:]"), text).otherwise("")
    found = docs.drop(*kinds, "other").withColumn("_text", some)
    found = found.withColumns({kind: pattern_spans(F.col("_text"), kind) for kind in kinds})
    found = found.withColumn("_rest", _blanked(F.col("_text"), F.concat(*kinds)))

    used = model.used()

    def measured(span: Column) -> Column:
        size = F.least(span["start"], F.lit(CONTEXT_CHARS))
        before = F.substring("_rest", span["start"] - size + 1, size)
        features = [f if i in used else F.lit(0.0) for i, f in enumerate(span_features(span["value"], before))]
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.array(*features).alias("features"))

    def scored(span: Column) -> Column:
        score = model.score([span["features"][i] for i in range(max(used, default=-1) + 1)])
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    proposed = F.concat(*[find_spans(F.col("_rest"), pattern) for pattern in PROPOSALS.values()])
    found = found.withColumn("_proposed", proposed)
    found = found.withColumn("_scored", F.transform(F.transform("_proposed", measured), scored))
    chosen = _without_overlap(F.filter("_scored", lambda span: span["score"] >= model.threshold))
    return found.withColumn("other", chosen).drop("_text", "_rest", "_proposed", "_scored")
