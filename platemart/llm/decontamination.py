"""Detect benchmark passages in training documents with a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is a set of word shingles with their offsets. If a match requires ``needed`` of its
``n`` shingles, it must include at least one of any ``n - needed + 1``, so only that many of the rarest shingles are
joined to the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from platemart.errors import InputError
from platemart.llm.corpus import (
    ascii_lower,
    select_keyed_rows,
    select_keyed_texts,
    null_to_empty,
)
from platemart.operators.bloom import with_bloom_flag
from platemart.sources.workspace import materialize, stage

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty(text)), lit(WORD_PATTERN), 0)


def _shingle_hash(start_column: str, width: int) -> Column:
    """Hash ``width`` consecutive elements of ``words``, starting at the position in ``start_column``."""
    return xxhash64(*(get("words", col(start_column) + step) for step in range(width)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _extract_words("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", "start", window_words), " ").alias("window")
    return (
        items.withColumn("start", explode(starts)).select("item_id", window).distinct()
    )


def _build_window_shingles(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each distinct window into shingles. A window shorter than a shingle yields one of its own ``width``."""
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
        .withColumns(
            {"length": size("words"), "width": least(size("words"), lit(shingle_words))}
        )
        .withColumn("offset", explode(expr("sequence(0, length - width)")))
        .select(
            "window",
            "length",
            "width",
            "offset",
            _shingle_hash("offset", shingle_words).alias("shingle"),
        )
    )


def _scan_candidate_shingles(
    docs: DataFrame, shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Scan the texts once for positions whose shingle may be in the benchmark, keeping the surrounding words.

    A size-bounded Bloom filter discards nearly all other positions before any shuffle. Each document's first
    position is also kept, flagged as ``opens``, to carry its word count.
    """
    counts_by_width = dict(shingles.groupBy("width").count().collect()) or {
        shingle_words: 1
    }
    shingle_structs = [
        struct(
            lit(width).alias("width"), _shingle_hash("position", width).alias("shingle")
        )
        for width in counts_by_width
    ]
    positions = (
        select_keyed_texts(docs)
        .select("doc", _extract_words("text").alias("words"))
        .select("doc", "words", posexplode_outer("words").alias("position", "word"))
        .withColumn(
            "gram",
            (
                explode(array(*shingle_structs))
                if len(shingle_structs) > 1
                else shingle_structs[0]
            ),
        )
        .select("doc", "words", "position", "gram.*")
    )
    is_candidate = col("passes")
    is_doc_start = (coalesce("position", lit(0)) == 0) & (
        col("width") == max(counts_by_width)
    )
    margin = when(
        col("width") == shingle_words, window_words - shingle_words
    ).otherwise(0)
    context_start = greatest(col("position") - margin, lit(0))
    return (
        with_bloom_flag(
            positions, shingles, sum(counts_by_width.values()), col("shingle"), "passes"
        )
        .filter(is_candidate | is_doc_start)
        .select(
            "doc",
            size("words").alias("n_words"),
            is_doc_start.alias("opens"),
            "position",
            when(is_candidate, col("shingle")).alias("shingle"),
            context_start.alias("context_start"),
            when(
                is_candidate,
                F.slice("words", context_start + 1, col("width") + 2 * margin),
            ).alias("context"),
        )
    )


def _select_prefix_shingles(
    shingles: DataFrame, occurrences: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's prefix for prefix filtering: its shingles with the lowest corpus frequency."""
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    return (
        shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
        .withColumn("n_shingles", expr("length - width + 1"))
        .withColumn("needed", ceil(F.round(col("n_shingles") * min_containment, 9)))
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= n_shingles - needed + 1 AND count IS NOT NULL")
        .drop("rank", "count")
    )


def _find_verified_matches(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find window matches. Hashes only generate candidates, which are verified by comparing the actual words."""
    word_matches_sql = "zip_with(split(window, ' '), slice(context, start - context_start + 1, length), (a, b) -> a <=> b)"
    shared_shingles_sql = "filter(sequence(1, n_shingles), at -> NOT array_contains(slice(agreeing, at, width), false))"
    return (
        occurrences.join(prefixes, "shingle")
        .withColumn("start", expr("position - offset"))
        .filter("length <= n_words AND start >= 0 AND start + length <= n_words")
        .withColumn("agreeing", explode(array(expr(word_matches_sql))))
        .filter(f"size({shared_shingles_sql}) >= needed")
        .selectExpr("doc", "window", "start", "start + length AS end")
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into disjoint spans and count the words they cover."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("doc", "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
        )
    )


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    min_containment: float = 1.0,
    min_hit_percent: int = 5,
) -> DataFrame:
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise InputError(
            "shingle_words must be from 1 to window_words, and min_containment above 0 and at most 1"
        )
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = materialize(_build_window_shingles(item_windows, shingle_words))
    scanned = stage(
        _scan_candidate_shingles(docs, shingles, window_words, shingle_words)
    )
    occurrences = scanned.filter("shingle IS NOT NULL")
    matches = materialize(
        _find_verified_matches(
            occurrences, _select_prefix_shingles(shingles, occurrences, min_containment)
        )
    )
    matched_items = (
        matches.select("doc", "window")
        .distinct()
        .join(item_windows, "window")
        .groupBy("doc")
    )
    matched_items = matched_items.agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        scanned.filter("opens")
        .join(_merge_match_spans(matches).join(matched_items, "doc"), "doc", "left")
        .selectExpr(
            "doc",
            "bigint(n_words) AS n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0)
            & (100 * col("n_hit") >= min_hit_percent * col("n_words")),
        )
    )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    A window is ``window_words`` (default 13) consecutive words of a benchmark item, or the whole item if it is
    shorter. Each of its shingles has ``shingle_words`` (default 5) words. A window matches where a fraction of at
    least ``min_containment`` (default 1.0) of its shingles appear at their expected offsets. The words it covers
    count as hits, and ``spans`` lists them as end-exclusive word ranges. A document is contaminated if it has a hit
    and at least ``min_hit_percent`` (default 5) percent of its words are hits.

    Null and empty texts have no words, and texts are never truncated. Duplicate documents and documents with a null
    id are preserved. Item ids are deduplicated, and an item with a null id can match but is not listed. Other columns
    are ignored. An empty benchmark leaves all documents uncontaminated, and empty input yields empty output.
    """
    overlap = _compute_overlap(docs, benchmark, **options)
    return overlap.select("doc.doc_id", *overlap.drop("doc").columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_benchmark_overlap` flags as contaminated, preserving all columns.

    Null and empty texts are kept, as are all rows if the benchmark is empty. Texts are never truncated, documents
    exactly at the threshold are dropped, and duplicate rows are kept or dropped together. Empty input yields empty
    output.
    """
    contaminated = stage(
        _compute_overlap(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc")
        .distinct()
    )
    return (
        select_keyed_rows(docs).join(contaminated, "doc", "left_anti").select("row.*")
    )
