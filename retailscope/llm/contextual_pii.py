"""Personal data in texts: fixed patterns, and contexts bootstrapped from what they find.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They seed a second search: the words around them, alone and together with the
shape of the number, are lexical patterns; patterns and the identifiers in them
form a graph on which confidence is passed back and forth; identifiers of unseen
form in trusted patterns are reported too, and seed further patterns. Built-in
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import left_join_few, stored

#: In the order in which spans are reported. Possessive repeats and look-behinds
#: find the same matches as the plain forms, without trying every start in a long run.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Words with digits, joined by single separators: what an identifier may look like.
CANDIDATE = r"(?<![0-9A-Za-z])[A-Za-z]*+[0-9][0-9A-Za-z]*+(?:[\x20./-]?[()]?[\x20]?[0-9][0-9A-Za-z]*+)*+"
CANDIDATE_DIGITS = 7


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Checks beyond the form of a match."""
    count = F.length(digits_of(match))
    if kind == "ip":
        return match.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2}|)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)){3}$")
    if kind == "card":
        return F.when(count.between(16, 19), passes_luhn(digits_of(match))).otherwise(False)
    return count.between(8, 15) if kind == "phone" else F.lit(True)


def find_matches(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Matches of all patterns with their places in code points, end exclusive, and the text around them.

    The text between the matches gives the places: they are running sums of
    lengths, taken per text over rows that hold no more than a match and its context.
    """
    hint = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    found = rows.select("id", "hash", "text", *(
        F.when(hint.get(kind, F.lit(True)), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(kind)
        for kind, pattern in patterns.items()))
    parts = found.select("id", "hash", F.explode(F.array(*(
        F.when(F.size(kind) > 0, F.struct(
            F.lit(kind).alias("kind"), F.col(kind).alias("matches"), F.split("text", pattern, -1).alias("between")))
        for kind, pattern in patterns.items()))).alias("k")).where("k is not null")
    each = parts.select("id", "hash", "k.kind", F.posexplode(F.arrays_zip(
        F.col("k.matches").alias("match"), F.col("k.between").alias("before"),
        F.slice("k.between", F.lit(2), F.size("k.between")).alias("after"))).alias("i", "m")).select(
            "id", "hash", "kind", "i", "m.match", F.length("m.before").alias("gap"),
            F.substring("m.before", -40, 40).alias("before"), F.substring("m.after", 1, 40).alias("after"))
    running = Window.partitionBy("id", "hash", "kind").orderBy("i")
    return each.where("match is not null").distinct().withColumn(
        "end", F.sum(F.col("gap") + F.length("match")).over(running)).withColumn(
            "start", F.col("end") - F.length("match")).drop("i", "gap")


def contexts(candidates: DataFrame) -> DataFrame:
    """The lexical patterns of each candidate: the word before it and the word after, with and without its shape.

    Signs between a word and the candidate, such as a colon or plus, don't count.
    """
    shape = F.regexp_replace(F.regexp_replace("match", "[A-Za-z]", "a"), "[0-9]", "9")
    signs = r"[^\p{L}\p{N}]+"
    bare = lambda text: F.lower(F.regexp_replace(text, f"^{signs}|{signs}$", ""))
    words = {"before": bare(F.element_at(F.split(bare(F.col("before")), r"\s+"), -1)),
             "after": bare(F.element_at(F.split(bare(F.col("after")), r"\s+"), 1))}
    return candidates.withColumn("pattern", F.explode(F.array_compact(F.array(*(
        F.when(word != "", F.concat_ws("\t", F.lit(side), word, *form))
        for side, word in words.items() for form in ([], [shape]))))))


def score_candidates(edges: DataFrame, rounds: int, min_seeds: int, min_score: float) -> DataFrame:
    """Pass confidence between patterns and instances; returns the score and best kind of each instance.

    A pattern's confidence in a kind is the mean score of its distinct
    instances for that kind, with one more of score 0 so that rare patterns
    stay in doubt; patterns with fewer than min_seeds distinct seeds of the
    kind have none. An instance scores as the best of its patterns. From
    min_score on it is a seed of the next round; the first seeds always score 1.
    """
    seeds = edges.where("kind is not null").select("match", "kind", F.lit(1.0).alias("score")).distinct()
    pairs = edges.select("pattern", "match").distinct()
    totals = pairs.groupBy("pattern").agg(F.count("*").alias("instances"))
    scores = seeds
    is_seed = F.col("score") >= min_score
    for _ in range(rounds):
        patterns = pairs.join(scores, "match").groupBy("pattern", "kind").agg(
            F.sum(F.when(is_seed, 1.0).otherwise(F.col("score"))).alias("total"), F.count_if(is_seed).alias("seeds"),
        ).where(F.col("seeds") >= min_seeds).join(totals, "pattern").select(
            "pattern", "kind", (F.col("total") / (F.col("instances") + 1)).alias("confidence"))
        found = pairs.join(seeds, "match", "left_anti").join(patterns, "pattern").groupBy("match", "kind").agg(
            F.max("confidence").alias("score"))
        scores = stored(seeds.unionByName(found.select("match", "kind", "score")), "identifier-scores")
    return scores.groupBy("match").agg(F.max(F.struct("score", "kind")).alias("best")).select(
        "match", "best.score", F.col("best.kind").alias("label"))


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       rounds: int = 2, min_seeds: int = 3, min_score: float = 0.7) -> DataFrame:
    """Spans per distinct (id, hash of text): array of kind, start, end, match and base.

    base tells spans found by form from those that the contexts add. Null and
    empty texts have no spans, and texts without spans have no row.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"),
                            F.col(text).alias("text")).where(F.col("text").rlike("[0-9]|@"))
    found = stored(find_matches(rows, KINDS | {"candidate": CANDIDATE}), "identifiers")
    valid = F.lit(False)
    for kind in KINDS:
        valid |= (F.col("kind") == kind) & is_valid(kind, F.col("match"))
    base = found.where(valid)
    candidates = found.where((F.col("kind") == "candidate") & (F.length(digits_of(F.col("match"))) >= CANDIDATE_DIGITS))
    inside = base.select(F.col("id").alias("base_id"), F.col("hash").alias("base_hash"), F.col("kind").alias("base_kind"),
                         F.col("start").alias("base_start"), F.col("end").alias("base_end"))
    labelled = stored(candidates.join(
        inside, F.col("id").eqNullSafe(F.col("base_id")) & (F.col("hash") == F.col("base_hash"))
        & (F.col("start") < F.col("base_end")) & (F.col("base_start") < F.col("end")), "left",
    ).groupBy("id", "hash", "match", "before", "after", "start", "end").agg(F.max("base_kind").alias("kind")),
        "labelled-identifiers")
    edges = contexts(labelled.withColumn("kind", F.expr("nullif(kind, 'email')")))  # numbers are no addresses
    scored = score_candidates(edges, rounds, min_seeds, min_score).where(F.col("score") >= min_score)
    # What has the very form of a kind but fails its checks is not of that kind.
    failed = ((F.col("label") == "card") & F.length(digits_of(F.col("match"))).between(16, 19) & ~is_valid("card", F.col("match"))
              ) | ((F.col("label") == "ip") & F.col("match").rlike(f"^{KINDS['ip']}$") & ~is_valid("ip", F.col("match")))
    # A context may be shared by several kinds; a number is only of one that its form allows.
    digits = F.length(digits_of(F.col("match")))
    possible = ((F.col("label") == "card") & digits.between(12, 19)) | ((F.col("label") == "phone") & (digits <= 15)) | (
        (F.col("label") == "ip") & F.col("match").rlike("^[0-9]{1,3}([^0-9]+[0-9]{1,3}){3}$"))
    added = labelled.where("kind is null").drop("kind").join(scored, "match").where(possible & ~failed).select(
        "id", "hash", F.col("label").alias("kind"), "start", "end", "match", F.lit(False).alias("base"))
    spans = base.select("id", "hash", "kind", "start", "end", "match", F.lit(True).alias("base")).unionByName(added)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return spans.groupBy("id", "hash").agg(F.sort_array(F.collect_list(
        F.struct(order.alias("order"), "start", "end", "kind", "match", "base"))).alias("spans"))


def with_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       columns: tuple[str, ...] = ("*",), **options) -> DataFrame:
    """Every document as struct doc, of the columns given, with its spans; repeated rows get equal spans."""
    spans = stored(find_personal_data(documents, doc_id, text, **options), "personal-data").select(
        F.col("id").alias("of_id"), F.col("hash").alias("of_hash"), "spans")
    rows = documents.select(F.struct(*columns).alias("doc"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    return rows.join(
        spans, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash")), "left",
    ).select("doc", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def replace_matches(text: Column, pattern: str, mark: str, chosen) -> Column:
    """The text with those matches of a pattern replaced that are chosen."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.concat(before, F.when(match.isNotNull() & chosen(match), mark).otherwise(F.coalesce(match, F.lit("")))))
    return F.array_join(pieces, "")


def mask_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets, columns unchanged.

    What has the form of a kind is replaced where the text is read, one kind after
    another. Only texts with identifiers that contexts add are joined with them.
    """
    spans = stored(find_personal_data(documents, doc_id, text, **options).select(
        F.col("id").alias("of_id"), F.col("hash").alias("of_hash"),
        F.transform(F.filter("spans", lambda s: ~s["base"]), lambda s: s["match"]).alias("added"),
    ).where(F.size("added") > 0), "added-identifiers")
    found = left_join_few(documents.select(
        F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")), spans)
    found = found.select("doc", F.col(f"doc.`{text}`").alias("masked"), "added")
    may_hold = {"email": F.col("masked").contains("@"), "phone": F.col("masked").contains("+")}
    for kind, pattern in KINDS.items():
        found = found.withColumn("masked", F.when(
            may_hold.get(kind, F.col("masked").rlike("[0-9]")),
            replace_matches(F.col("masked"), pattern, f"<{kind}>", lambda match: is_valid(kind, match)),
        ).otherwise(F.col("masked")))
    found = found.withColumn("masked", F.when(F.size("added") > 0, replace_matches(
        F.col("masked"), CANDIDATE, "<identifier>", lambda match: F.array_contains("added", match))).otherwise(F.col("masked")))
    return found.select(*(F.col("masked" if name == text else f"doc.`{name}`").alias(name) for name in documents.columns))
