"""Extract the main text of web pages by removing boilerplate that repeats across a host's pages.

Each page is serialized to a token stream, with one token per block tag and one per word. A host's streams are
concatenated, and a suffix array groups the occurrences of each token n-gram (the ``run`` column). Longer repeats
appear as overlapping n-grams. Menus, ads and the like are excluded by markup alone, even on single-page hosts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from platemart.llm.batches import (
    flatten,
    offsets_to_parent_indices,
    run_start_mask,
    split_batches_by_bytes,
)
from platemart.llm.corpus import null_to_empty, url_host
from platemart.llm.markup import Block, PageContent, read_content
from platemart.operators.lookups import Lookup
from platemart.session import repartition_by_keys
from platemart.sources.workspace import materialize

# Must match the seed of Spark's xxhash64, so that Python and the JVM produce the same n-gram hashes.
_HASH_SEED = 42
_FEWEST_PAGES_PER_SHARD = 16
_MOST_PAGES_PER_SHARD = 192
_RUN_COUNTS_SCHEMA = "host string, run string, pages long"
_EXTRACTED_SCHEMA = "text string, n_template_words long, n_markup_words long"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for boilerplate detection.

    An n-gram of ``run_tokens`` tokens is boilerplate if it occurs on at least ``min_pages`` and at least ``min_share``
    of a host's distinct pages. The page threshold doubles for text inside an article declared in the markup. A page
    that would lose more than ``max_loss`` of its content, or ``max_article_loss`` of a declared article, is treated as
    a near-duplicate of other pages: the repeated text is the article itself, so it is kept.
    """

    run_tokens: int = 8
    min_pages: int = 3
    min_share: float = 0.4
    max_loss: float = 0.8
    max_article_loss: float = 0.6

    def pages_needed(self) -> Column:
        return greatest(
            lit(self.min_pages), F.round(self.min_share * col("host_pages"), 9)
        )


def _serialize_blocks(blocks: list[Block]) -> str:
    return " ".join(f"<{tag}> {text}" for tag, text in blocks)


def _hash_ngrams(stream: str, ngram_size: int) -> np.ndarray:
    tokens = stream.split(" ")
    ngrams = map(" ".join, zip(*(tokens[shift:] for shift in range(ngram_size))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(str.encode, ngrams), repeat(_HASH_SEED)),
        np.uint64,
    ).view(np.int64)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes on their first ``depth`` tokens by prefix doubling. Also return a mask of prefix group starts."""
    keys, prefix_len = tokens.astype(np.int64), 1
    while True:
        suffixes = np.argsort(keys)
        is_new_prefix = run_start_mask(keys[suffixes])
        if prefix_len >= depth:
            return suffixes, is_new_prefix
        ranks = np.empty(len(keys), np.int64)
        ranks[suffixes] = np.cumsum(is_new_prefix)
        step = min(prefix_len, depth - prefix_len)
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        prefix_len += step


def _find_frequent_ngrams(shard: pa.Table, rule: TemplateRule) -> pa.Table:
    """Count distinct pages per frequent n-gram in a shard. A final row with a null ``run`` holds the shard total."""
    streams = shard["stream"].unique()
    min_support = max(math.ceil(round(rule.min_share * len(streams), 9)), 1)
    if not shard["is_split"][0].as_py():
        min_support = max(min_support, rule.min_pages)
    ngrams, counts = [], []
    if len(streams) >= min_support:
        words, offsets = flatten(
            pc.split_pattern(pc.binary_join_element_wise(streams, "", " "), " ")
        )
        tokens = words.dictionary_encode().indices.to_numpy().copy()
        # End each page with a unique sentinel token so that repeats cannot cross page boundaries.
        tokens[offsets[1:] - 1] = -1 - np.arange(len(streams))
        suffixes, is_new_prefix = build_suffix_array(tokens, rule.run_tokens)
        ngram_ids = np.cumsum(is_new_prefix) - 1
        page_indices = offsets_to_parent_indices(offsets)
        is_candidate = np.bincount(ngram_ids)[ngram_ids] >= min_support
        ngram_page_keys = np.unique(
            ngram_ids[is_candidate] * len(streams)
            + page_indices[suffixes[is_candidate]]
        )
        candidate_ids, page_counts = np.unique(
            ngram_page_keys // len(streams), return_counts=True
        )
        starts = suffixes[is_new_prefix][candidate_ids]
        is_frequent = (page_counts >= min_support) & (
            starts + rule.run_tokens < offsets[page_indices[starts] + 1]
        )
        ngrams = [
            " ".join(words[start : start + rule.run_tokens].to_pylist())
            for start in starts[is_frequent]
        ]
        counts = page_counts[is_frequent].tolist()
    ngram_array = pa.array([*ngrams, None], pa.string())
    return pa.table(
        {
            "host": pa.repeat(shard["host"][0], len(ngram_array)),
            "run": ngram_array,
            "pages": [*counts, len(streams)],
        }
    )


def _build_token_streams(host_pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with the full page's token ``stream``, deduplicating each host's pages within a batch."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            streams = [
                _serialize_blocks(read_content(html).page)
                for html in batch["html"].to_pylist()
            ]
            row_by_key = {
                key: row
                for row, key in enumerate(zip(batch["host"].to_pylist(), streams))
                if key[1]
            }
            tokenized = batch.drop_columns("html").append_column(
                "stream", pa.array(streams, pa.string())
            )
            yield tokenized.take(pa.array(row_by_key.values(), pa.int32()))

    return host_pages_df.mapInArrow(
        tokenize_batches,
        StructType([*host_pages_df.drop("html").schema]).add("stream", "string"),
    )


def _recount_ngram_pages(
    host_pages_df: DataFrame, ngrams_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Recompute the ``pages`` count of each n-gram in ``ngrams_df`` over all distinct pages of its host."""

    @arrow_udf("array<long>")
    def match_ngrams(streams: pa.Array, candidates: pa.Array) -> pa.Array:
        matches = (
            np.intersect1d(_hash_ngrams(s, ngram_size), c.values)
            for s, c in zip(streams.to_pylist(), candidates)
        )
        return pa.array(matches, pa.list_(pa.int64()))

    ngrams_df = ngrams_df.drop("pages").withColumn("hash", xxhash64("run"))
    candidate_lookup = Lookup(
        ngrams_df.groupBy("host").agg(collect_set("hash").alias("wanted")), "host"
    )
    streams_df = _build_token_streams(
        candidate_lookup.attach(host_pages_df, col("host")).filter("wanted IS NOT NULL")
    )
    matches_df = streams_df.select(
        "host",
        md5("stream").alias("page"),
        match_ngrams("stream", "wanted").alias("present"),
    )
    grouped = (
        matches_df.distinct()
        .select("host", explode("present").alias("hash"))
        .groupBy("host", "hash")
    )
    return ngrams_df.join(
        grouped.agg(count("*").alias("pages")), ["host", "hash"]
    ).drop("hash")


def learn_templates(
    pages_df: DataFrame, rule: TemplateRule = TemplateRule(), shard_bytes: int = 1 << 22
) -> DataFrame:
    """Return each host's boilerplate n-grams: ``host``, ``run``, matching ``pages`` and total distinct ``host_pages``.

    Hosts with many pages or more than ``shard_bytes`` are hash-partitioned by content into shards, each with its own
    suffix array. An n-gram that is frequent on a host must be frequent in at least one shard, and any n-gram not
    reported by every shard is recounted over all pages. The result is therefore exact for any shard size.
    """
    host_pages_df = pages_df.select("html", url_host(col("url")).alias("host")).filter(
        "host != '' AND html IS NOT NULL"
    )
    n_shards = least(
        F.sum(octet_length("html")) / shard_bytes, count("*") / _FEWEST_PAGES_PER_SHARD
    )
    n_shards = greatest(n_shards, count("*") / _MOST_PAGES_PER_SHARD)
    large_hosts = Lookup(
        host_pages_df.groupBy("host")
        .agg(ceil(n_shards).alias("shards"))
        .filter("shards > 1"),
        "host",
    )
    sharded_df = large_hosts.attach(
        _build_token_streams(host_pages_df).select("stream", "host"), col("host")
    ).selectExpr(
        "host",
        "pmod(xxhash64(stream), coalesce(shards, 1)) AS shard",
        "shards IS NOT NULL AS is_split",
        "stream",
    )
    shard_counts = repartition_by_keys(sharded_df, "host", "shard").groupBy(
        "host", "shard"
    )
    shard_counts = materialize(
        shard_counts.applyInArrow(
            lambda shard: _find_frequent_ngrams(shard, rule), _RUN_COUNTS_SCHEMA
        )
    )

    totals_df = shard_counts.groupBy("host", "run").agg(
        F.sum("pages").alias("pages"), count("*").alias("shards")
    )
    hosts_df = totals_df.filter("run IS NULL").selectExpr(
        "host", "pages AS host_pages", "shards AS host_shards"
    )
    ngrams_df = materialize(
        totals_df.filter("run IS NOT NULL").join(
            hosts_df.filter(col("host_pages") >= rule.min_pages), "host"
        )
    )
    if not (incomplete_df := ngrams_df.filter("shards < host_shards")).isEmpty():
        ngrams_df = ngrams_df.filter("shards = host_shards").unionByName(
            _recount_ngram_pages(host_pages_df, incomplete_df, rule.run_tokens)
        )
    return ngrams_df.filter(col("pages") >= rule.pages_needed()).select(
        "host", "run", "pages", "host_pages"
    )


def _content_word_mask(
    words: list[str], covered: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the words to keep in a block.

    An n-gram that only spills over from a neighboring block removes nothing. A few uncovered words among boilerplate
    n-grams are treated as template variables and removed too.
    """
    n_covered = int(covered.sum())
    if n_covered < min(len(words), ngram_size - 1):
        return np.ones(len(words), bool)
    return ~covered & (len(words) - n_covered >= ngram_size)


def _extract_page_text(
    content: PageContent,
    template_hashes: pa.Array | None,
    high_support_hashes: pa.Array | None,
    rule: TemplateRule,
) -> tuple[str, int, int]:
    """Return a page's text without boilerplate, and the number of words removed by templates and by markup."""
    word_counts = [block.text.count(" ") + 1 for block in content.page]
    full_text = " ".join(block.text for block in content.blocks)
    n_selected = sum(word_counts[index] for index in content.chosen)
    if (
        not template_hashes
        or not np.isin(
            page_hashes := _hash_ngrams(
                _serialize_blocks(content.page), rule.run_tokens
            ),
            template_hashes,
        ).any()
    ):
        return full_text, 0, sum(word_counts) - n_selected

    def build_coverage_masks(ngram_hashes: pa.Array) -> list[np.ndarray]:
        covered = (
            np.convolve(np.isin(page_hashes, ngram_hashes), np.ones(rule.run_tokens))
            > 0
        )
        return [
            covered[end - size : end]
            for size, end in zip(
                word_counts, accumulate(size + 1 for size in word_counts)
            )
        ]

    coverage_masks = build_coverage_masks(template_hashes)
    content_words = []
    n_covered_outside = sum(
        int(coverage_masks[index].sum())
        for index in set(range(len(word_counts))) - set(content.chosen)
    )
    removal_masks = (
        build_coverage_masks(high_support_hashes)
        if content.declared
        else coverage_masks
    )
    for index in content.chosen:
        words = content.page[index].text.split(" ")
        content_words += compress(
            words, _content_word_mask(words, removal_masks[index], rule.run_tokens)
        )
    n_removed = n_selected - len(content_words)
    if n_removed > n_selected * (
        rule.max_article_loss if content.declared else rule.max_loss
    ):
        content_words, n_removed = [full_text], 0
    return (
        " ".join(content_words),
        n_covered_outside + n_removed,
        sum(word_counts) - n_selected - n_covered_outside,
    )


def extract_main_text(
    pages_df: DataFrame,
    rule: TemplateRule = TemplateRule(),
    templates_df: DataFrame | None = None,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text``: its article blocks in order, joined by single spaces.

    ``templates_df`` may come from :func:`learn_templates` on an earlier crawl; by default templates are learned from
    ``pages_df``. ``n_template_words`` counts removed words that match a template, and ``n_markup_words`` the rest.

    Null or empty HTML produces an empty text. HTML is parsed in full, however long or malformed. Pages without a host
    are filtered by markup only. Duplicate pages count once towards a template, but each produces an output row, even
    with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    templates_df = (
        learn_templates(pages_df, rule) if templates_df is None else templates_df
    )
    high_support_hash = when(col("pages") >= 2 * rule.pages_needed(), xxhash64("run"))
    hash_aggs = [
        collect_set(xxhash64("run")).alias("runs"),
        collect_set(high_support_hash).alias("firm_runs"),
    ]
    input_df = pages_df.select("page_id", "url", null_to_empty("html").alias("html"))
    input_df = Lookup(templates_df.groupBy("host").agg(*hash_aggs), "host").attach(
        input_df, url_host(col("url"))
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            contents = map(read_content, batch["html"].to_pylist())
            results = (
                _extract_page_text(
                    content, template_hashes.values, high_support_hashes.values, rule
                )
                for content, template_hashes, high_support_hashes in zip(
                    contents, batch["runs"], batch["firm_runs"]
                )
            )
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *map(pa.array, zip(*results))],
                schema.names,
            )

    schema = StructType(
        [
            *input_df.select("page_id", "url").schema,
            *StructType.fromDDL(_EXTRACTED_SCHEMA),
        ]
    )
    return input_df.mapInArrow(extract_batches, schema)
