"""Licence detection by the Dice coefficient of word bigrams, using built-in Spark functions.

Each text is split into *segments* at line and sentence boundaries. A licence may be any span of
consecutive segments, from one sentence to the whole file. Dice(A, B) >= t requires A to contain at
least t / (2 - t) of B and to be at most (2 - t) / t times as large. Trimming a leading or trailing
segment that adds no template bigram never lowers the score. Only spans that survive these pruning
rules are scored.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.llm.corpus import join_document_results, document_key, word_hashes
from stallbook.llm.licence_templates import standard_templates
from stallbook.operators.joins import broadcast_if_small
from stallbook.session import Materialise, materialise, scratch_tables

# A match is treated as redundant if a better match overlaps more than this fraction of it.
_MAX_OVERLAP = 0.2


def scan_licences(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Add the best ``licence``, its ``dice`` score, and a sorted list of all ``licences`` found.

    ``templates`` has ``licence`` and ``text`` columns and defaults to ``standard_templates``.
    Matching ignores case, punctuation, line wrapping and the spelling of "licence". A span of lines
    or sentences matches a template if its Dice coefficient is at least ``threshold``. Only the best
    match for a passage is reported, so similar licences do not cause false positives. Ties are
    broken by larger template, then alphabetically by licence name.

    If nothing matches, as for null or empty text, ``licence`` and ``dice`` are null and the list is
    empty. Texts are never truncated. Ids may be null or duplicated, and duplicate rows get the same
    result. Templates with a null field or fewer than two words are ignored. Either input may be
    empty. Existing columns are preserved unless an output column has the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1].")
    templates = template_table(docs.sparkSession) if templates is None else templates
    with scratch_tables(docs.sparkSession) as store:
        prepared = store(_prepare_templates(templates, threshold))
        index = prepared.select(
            "template", "needed", F.explode("wording").alias("bigram")
        )
        num_entries = index.count()
        index, prepared = broadcast_if_small(index, num_entries), broadcast_if_small(
            prepared, num_entries
        )

        texts = store(
            _find_candidate_texts(store, docs.select(document_key(), "text"), index)
        )
        candidates = _find_start_positions(texts, index).join(prepared, "template")
        best_matches = _select_best_matches(
            _match_templates(texts, candidates, threshold)
        )
        results = best_matches.groupBy("document").agg(
            F.min("best")["licence"].alias("licence"),
            F.min("best")["dice"].alias("dice"),
            F.sort_array(F.collect_set("best.licence")).alias("licences"),
        )
        results = materialise(results)
    return join_document_results(docs, results).withColumn(
        "licences", F.coalesce("licences", F.array())
    )


def template_table(spark: SparkSession) -> DataFrame:
    """Return the standard templates as a DataFrame that can be unioned with custom ones."""
    templates_json = json.dumps(
        [{"licence": name, "text": text} for name, text in standard_templates()]
    )
    rows = F.from_json(
        F.lit(templates_json), "array<struct<licence string, text string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _normalise_text() -> Column:
    return F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))


def _bigrams(words: Column) -> Column:
    """Return an array of bigram hashes, indexed by the position of each bigram's first word."""
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda word, i: F.xxhash64(F.get(words, i), word))


def _prepare_templates(templates: DataFrame, threshold: float) -> DataFrame:
    """Compute each template's distinct bigrams (``wording``) and pruning bounds.

    A match must share at least ``needed`` bigrams and have at most ``largest`` distinct bigrams.
    """
    prepared = templates.select("licence", "text").dropna().distinct()
    prepared = prepared.withColumn("words", word_hashes(_normalise_text()))
    prepared = prepared.withColumn(
        "wording", F.array_distinct(_bigrams(F.col("words")))
    )
    # Lower the ratio slightly so rounding error cannot exclude a match exactly at the threshold.
    size = F.size("wording")
    ratio = threshold / (2 - threshold) * (1 - 1e-9)
    return prepared.select(
        F.xxhash64("licence", "text").alias("template"),
        "licence",
        "wording",
        F.ceil(size * ratio).alias("needed"),
        F.floor(size / ratio).alias("largest"),
    )


def _find_candidate_texts(
    store: Materialise, texts: DataFrame, index: DataFrame
) -> DataFrame:
    """Return distinct documents with the ``templates`` they share enough bigrams with to match."""
    words = texts.select("document", word_hashes(_normalise_text()).alias("words"))
    bigram = F.explode(F.array_distinct(_bigrams(F.col("words")))).alias("bigram")
    hits = words.select("document", bigram).join(index, "bigram")
    pairs = hits.groupBy("document", "template", "needed").count()
    pairs = store(pairs.filter(F.col("count") >= F.col("needed")))
    templates_by_doc = pairs.groupBy("document").agg(
        F.collect_list("template").alias("templates")
    )
    candidates = texts.join(
        broadcast_if_small(templates_by_doc, pairs.count()), "document"
    )
    return candidates.dropDuplicates(["document"])


def _parse_bigrams(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the arrays ``bigrams``, ``before`` and ``after``.

    ``before`` and ``after`` count the words that precede and follow each word in its segment.
    """

    def map_words(func: Callable[[Column, Column], Column]) -> Column:
        return F.flatten(
            F.transform(
                "pieces",
                lambda segment: F.transform(segment, lambda _, i: func(segment, i)),
            )
        )

    segments = F.transform(F.split(_normalise_text(), r"[.!?]\s|\n"), word_hashes)
    segmented = texts.withColumn("pieces", segments).withColumn(
        "words", F.flatten("pieces")
    )
    array_columns = {
        "bigrams": _bigrams(F.col("words")),
        "before": map_words(lambda segment, i: i),
        "after": map_words(lambda segment, i: F.size(segment) - 1 - i),
    }
    return segmented.withColumns(array_columns).drop("text", "pieces", "words")


def _find_start_positions(texts: DataFrame, index: DataFrame) -> DataFrame:
    """For each document and template, list the ``start`` of every segment with a template bigram.

    ``reach`` is the position by which all of the segment's template bigrams have recurred, so a
    span that long scores at least as well without the segment. This bound avoids scanning a
    repetitive text to the end from every line.
    """
    exploded = F.posexplode(F.arrays_zip("bigrams", "before")).alias("place", "at")
    positions = _parse_bigrams(texts).select("document", "templates", exploded)
    hits = positions.withColumn("bigram", F.col("at.bigrams")).join(index, "bigram")
    bigram_window = Window.partitionBy("document", "template", "bigram").orderBy(
        "place"
    )
    hits = hits.filter(F.array_contains("templates", F.col("template"))).select(
        "document",
        "template",
        (F.col("place") - F.col("at.before")).alias("start"),
        F.lead("place", default=2**31 - 1).over(bigram_window).alias("again"),
    )
    starts = hits.groupBy("document", "template", "start").agg(
        F.max("again").alias("reach")
    )
    starts_agg = F.collect_list(F.struct("start", "reach")).alias("starts")
    return starts.groupBy("document", "template").agg(starts_agg)


def _match_templates(
    texts: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return a ``match`` struct for each matching span and template. Better matches sort first."""
    candidate = F.struct("licence", "wording", "needed", "largest", "starts")
    candidates = candidates.groupBy("document").agg(
        F.collect_list(candidate).alias("searches")
    )
    parsed = _parse_bigrams(texts.join(candidates.hint("merge"), "document"))
    parsed = parsed.select("document", "bigrams", "after", F.inline("searches"))

    def find_matching_spans(bounds: Column) -> Column:
        spans = _candidate_spans(
            bounds["start"], F.least(bounds["reach"], F.size("bigrams"))
        )
        return F.filter(spans, lambda span: span["dice"] >= threshold)

    matches = F.inline(F.flatten(F.transform("starts", find_matching_spans)))
    matches = parsed.select(
        "document", "licence", F.size("wording").alias("size"), matches
    )
    match = F.struct(-F.col("dice"), -F.col("size"), "licence", "dice", "start", "end")
    return matches.select("document", match.alias("match"))


def _candidate_spans(start: Column, max_end: Column) -> Column:
    """Compute ``dice`` for each span from ``start`` whose last segment adds a template bigram."""

    def slice_bigrams(end: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole document on every call.
        return F.transform(
            F.sequence(start, end - 1), lambda pos: F.get("bigrams", pos)
        )

    def find_end_positions(window: Column) -> Column:
        within_limit = F.filter(
            F.array_distinct(window), lambda _, i: i < F.col("largest")
        )
        shared = F.array_intersect(within_limit, "wording")
        positions = F.transform(
            shared, lambda hit: start + F.array_position(window, hit).cast("int")
        )
        positions = F.filter(
            F.sort_array(positions), lambda _, i: i + 1 >= F.col("needed")
        )
        return F.array_distinct(
            F.transform(positions, lambda pos: pos + F.get("after", pos))
        )

    def compute_dice(span: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(span, "wording"))
            / (F.size(span) + F.size("wording"))
        )

    def score_span(end: Column) -> Column:
        score = _evaluate_once(F.array_distinct(slice_bigrams(end)), compute_dice)
        return F.struct(start.alias("start"), end.alias("end"), score.alias("dice"))

    def extend_if_needed(prefix: Column) -> Column:
        is_full = F.size(F.array_distinct(prefix)) >= F.col("largest")
        return F.when(is_full | (start + F.size(prefix) == max_end), prefix).otherwise(
            slice_bigrams(max_end)
        )

    window = _evaluate_once(
        slice_bigrams(F.least(max_end, start + 2 * F.col("largest")).cast("int")),
        extend_if_needed,
    )
    return F.transform(_evaluate_once(window, find_end_positions), score_span)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark recomputing ``value`` for every reference to it."""
    return F.transform(F.array(value), func)[0]


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select each passage's ``best`` matches by greedy non-maximum suppression."""
    position_window = Window.partitionBy("document").orderBy("match.start", "match")
    prev_max_end = F.max("match.end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn("apart", F.col("match.start") >= prev_max_end)
    matches = matches.withColumn("passage", F.count_if("apart").over(position_window))
    ranked = F.sort_array(F.collect_list("match")).alias("ranked")
    passages = matches.groupBy("document", "passage").agg(ranked)

    def add_unless_suppressed(selected: Column, match: Column) -> Column:
        def exceeds_max_overlap(better_match: Column) -> Column:
            end = F.least(match["end"], better_match["end"])
            overlap = end - F.greatest(match["start"], better_match["start"])
            return overlap > _MAX_OVERLAP * (match["end"] - match["start"])

        return F.when(F.exists(selected, exceeds_max_overlap), selected).otherwise(
            F.concat(F.array(match), selected)
        )

    best = F.explode(
        F.aggregate("ranked", F.slice("ranked", 1, 1), add_unless_suppressed)
    )
    return passages.select("document", best.alias("best"))
