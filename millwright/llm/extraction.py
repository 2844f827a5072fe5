"""Extract the main text of web pages, using per-site suffix arrays to detect boilerplate.

Boilerplate identified by a page's markup is removed first (see ``html_blocks``). The remaining blocks are tokenized and
concatenated per host. A suffix array over these tokens finds the n-grams that recur on many distinct pages, which form
the site's template. Spans matching the template are removed, and unique spans are kept.

Large hosts are partitioned into slices of bounded size. An n-gram that occurs on a given fraction of a host's pages
reaches that fraction in at least one slice, so the per-slice suffix arrays miss no candidates. Candidates are then
counted across the whole host. A section-specific template may not reach that fraction in any slice, so every n-gram
outside marked articles is also counted, and those counts are aggregated per host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import to_utf8_bytes
from millwright.llm.html_blocks import extract_content_blocks
from millwright.llm.tasks import (
    Batches,
    arrow_schema,
    expand_counts,
    list_column,
    map_batches,
    offsets_of,
    run_starts,
    store,
    iter_text_batches,
)
from millwright.llm.words import PRESERVE_CASE, Words, combine, gram_hashes, mix64

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGE_SCHEMA = (
    "page_id long, url string, host string, slices int, content long, "
    "blocks array<struct<text: string, tag: string, is_marked: boolean>>"
)
_CANDIDATE_SCHEMA = "host string, slices int, substring long"
_COUNT_SCHEMA = "host string, slices int, substring long, pages long, all_pages long"
_UNMARKED_SCHEMA = "site string, part int, substring long, pages long"
_TEXT_SCHEMA = "page_id long, url string, text string"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying an n-gram of ``length`` tokens as part of a site's template.

    The n-gram must occur on at least ``pages`` distinct pages and on a ``share`` fraction of the host's pages. Articles
    quote each other and reuse stock phrases, so ``article_pages`` and ``article_share`` apply inside marked articles.
    An n-gram found outside marked articles on ``section_pages`` distinct pages is removed there regardless of share.
    """

    length: int = 8
    pages: int = 2
    share: float = 0.25
    article_pages: int = 5
    article_share: float = 0.8
    section_pages: int = 20


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, and return the order and prefix ranks.

    Adjacent suffixes with the same rank share a prefix of at least ``depth`` tokens.
    """
    ranks = pd.factorize(tokens)[0] + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks << 32 | np.pad(ranks, (0, step))[step:]
        order = np.argsort(rank_pairs)
        ranks[order] = np.cumsum(run_starts(rank_pairs[order]))
        prefix_length += step
        if prefix_length == depth:
            return order, ranks


class _TokenStream:
    """The concatenated tokens of a set of pages.

    Each block is encoded as a tag token followed by its words. Short blocks are padded to a full n-gram by repeating
    the tag token. Each page ends with a unique sentinel token, so repeated n-grams never cross page boundaries.
    """

    def __init__(self, pages: pa.Table, length: int):
        self.length = length
        self.blocks = pc.list_flatten(pages["blocks"]).combine_chunks()
        self.page_offsets = offsets_of(pc.list_value_length(pages["blocks"]).to_numpy())
        words, tags = (
            Words(self.blocks.field(n).cast(pa.binary()).to_pylist(), PRESERVE_CASE)
            for n in ("text", "tag")
        )
        self.word_offsets = words.offsets
        block_pages, _ = expand_counts(np.diff(self.page_offsets))
        is_last_block = np.append(run_starts(block_pages), True)[1:]
        tag_counts = np.maximum(1, length - words.counts)
        block_ids, positions = expand_counts(tag_counts + words.counts + is_last_block)

        self.pages = block_pages[block_ids]
        self.is_marked = self.blocks.field("is_marked").to_numpy(zero_copy_only=False)[
            block_ids
        ]
        self.is_word = (positions >= tag_counts[block_ids]) & (
            positions < (tag_counts + words.counts)[block_ids]
        )
        self.tokens = np.where(
            positions < tag_counts[block_ids],
            mix64(tags.hashes())[block_ids],
            mix64(self.pages),
        )
        self.tokens[self.is_word] = words.hashes()
        # Count duplicate pages once and exclude empty pages.
        self.is_distinct = np.zeros(len(pages), bool)
        self.is_distinct[
            np.unique(pages["content"].to_numpy(), return_index=True)[1]
        ] = True
        self.is_distinct &= np.diff(self.page_offsets) > 0

    def count_pages(
        self, group_ids: np.ndarray, positions: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Count the distinct pages per group, given stream positions and their group ids."""
        pairs = pd.unique(
            (group_ids << 32 | self.pages[positions])[
                self.is_distinct[self.pages[positions]]
            ]
        )
        return np.bincount(pairs >> 32, minlength=num_groups)

    def frequent_substrings(self, min_pages: float) -> np.ndarray:
        """Return the hashes of n-grams whose suffix array interval covers at least ``min_pages`` distinct pages."""
        order, ranks = build_suffix_array(self.tokens, self.length)
        first_suffixes = order[run_starts(ranks[order])]
        is_frequent = (
            self.count_pages(ranks[order] - 1, order, len(first_suffixes)) >= min_pages
        )
        positions = first_suffixes[
            is_frequent & (first_suffixes + self.length < len(self.tokens))
        ]
        positions = positions[
            self.pages[positions] == self.pages[positions + self.length]
        ]
        return combine(
            self.tokens[positions + offset] for offset in range(self.length)
        ).view(np.int64)

    def unmarked_substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and distinct page counts of all n-grams that extend outside marked articles."""
        hashes = gram_hashes(self.tokens[:-1], range(self.length)).view(np.int64)
        starts = np.arange(len(hashes))
        cum_unmarked = offsets_of(~self.is_marked)
        stops = starts + self.length
        positions = starts[
            (self.pages[starts] == self.pages[stops])
            & (cum_unmarked[starts] < cum_unmarked[stops])
        ]
        group_ids, unique_hashes = pd.factorize(hashes[positions])
        return unique_hashes, self.count_pages(group_ids, positions, len(unique_hashes))

    def find(self, substrings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``substrings`` and the stream position of each match."""
        hashes = gram_hashes(self.tokens, range(self.length)).view(np.int64)
        indices = pd.Index(substrings.to_numpy()).get_indexer(hashes)
        return indices[indices >= 0], np.flatnonzero(indices >= 0)

    def covered_words(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the n-grams that begin at ``starts``."""
        size = len(self.tokens) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + self.length, minlength=size)
        )
        return coverage[:-1][self.is_word] > 0


def _strip_template_spans(
    text: str, is_template: np.ndarray, length: int
) -> str | None:
    """Remove template spans of at least ``length`` words from a block.

    Return None if the block is mostly template and has fewer than ``length`` other words.
    """
    run_ids = np.cumsum(run_starts(is_template))
    drop_mask = is_template & (np.bincount(run_ids)[run_ids] >= length)
    if 2 * is_template.sum() > len(is_template) and (~is_template).sum() < length:
        return None
    return " ".join(compress(text.split(" "), ~drop_mask))


def _remove_template(
    pages: pa.Table, template: pa.Table, rule: TemplateRule
) -> pa.Array:
    stream = _TokenStream(pages, rule.length)
    template_indices, starts = stream.find(template["substring"])
    is_marked = stream.is_marked[stream.is_word]
    in_articles = template["in_articles"].to_numpy()[template_indices]
    is_template = np.where(
        is_marked,
        stream.covered_words(starts[in_articles]),
        stream.covered_words(starts),
    )
    texts = stream.blocks.field("text").to_pylist()
    for block_id in np.flatnonzero(
        np.diff(offsets_of(is_template)[stream.word_offsets])
    ):
        start, stop = stream.word_offsets[block_id : block_id + 2]
        texts[block_id] = _strip_template_spans(
            texts[block_id], is_template[start:stop], rule.length
        )
    cleaned_texts = pa.array(texts, pa.string())
    offsets = offsets_of(cleaned_texts.is_valid().to_numpy(zero_copy_only=False))[
        stream.page_offsets
    ]
    return pc.binary_join(list_column(offsets, cleaned_texts.drop_null()), "\n")


def _partition_pages_by_host(pages: DataFrame, slice_bytes: int) -> DataFrame:
    """Parse pages into blocks and assign each page to a slice of its host. Duplicate pages share a slice."""
    url = F.col("url").cast("string")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        url,
        host.alias("host"),
        to_utf8_bytes("html").alias("text"),
    )
    num_slices = (
        F.ceil(F.sum(F.length("text") + 256) / slice_bytes).cast("int").alias("slices")
    )
    large_hosts = store(
        pages.groupBy("host").agg(num_slices).where("slices > 1"), "large-hosts"
    )

    def parse_pages(batches: Batches) -> Iterator[list]:
        for rows, html_docs in iter_text_batches(batches):
            blocks = [
                extract_content_blocks(html_doc.decode(errors="replace"))
                for html_doc in html_docs
            ]
            hashes = [
                xxhash.xxh3_64_intdigest("\n".join(block.text for block in page)) >> 1
                for page in blocks
            ]
            yield [
                rows["page_id"],
                rows["url"],
                rows["host"],
                rows["slices"],
                hashes,
                blocks,
            ]

    parsed = map_batches(
        pages.join(large_hosts, "host", "left").fillna({"slices": 1}),
        parse_pages,
        _PAGE_SCHEMA,
    )
    # Treat a page without a host as its own site.
    site_key = F.coalesce("host", F.concat(F.lit("/"), F.col("content").cast("string")))
    return parsed.withColumns(
        {"host": site_key, "slice": (F.col("content") % F.col("slices")).cast("int")}
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule(), slice_bytes: int = 2 << 20
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``, one block per line.

    The text is empty if the page is null, empty or all boilerplate. Malformed HTML is parsed on a best-effort basis.
    Pages without a host are cleaned using their markup alone. Duplicate pages count once, so their content is not
    mistaken for a template. Every input row produces an output row, even if its id is null or duplicated.
    ``slice_bytes`` does not affect the result.
    """
    candidates_schema, counts_schema, texts_schema = map(
        arrow_schema, (_CANDIDATE_SCHEMA, _COUNT_SCHEMA, _TEXT_SCHEMA)
    )
    unmarked_schema = arrow_schema(_UNMARKED_SCHEMA)

    def find_candidates(group: pa.Table) -> pa.Table:
        stream = _TokenStream(group, rule.length)
        is_whole_host = group["slices"][0].as_py() == 1
        min_pages = min(rule.pages, rule.article_pages) if is_whole_host else 1
        min_share = min(rule.share, rule.article_share) * (1 - 1e-9)
        hashes = stream.frequent_substrings(
            max(min_pages, min_share * stream.is_distinct.sum())
        )
        keys = group.select(["host", "slices"]).take(np.zeros(len(hashes), int))
        return pa.table([*keys.columns, hashes], schema=candidates_schema)

    def count_candidates(group: pa.Table, ngrams: pa.Table) -> pa.Table:
        if not len(group) or not len(ngrams):
            return counts_schema.empty_table()
        stream = _TokenStream(group, rule.length)
        counts = stream.count_pages(*stream.find(ngrams["substring"]), len(ngrams))
        totals = np.full(len(ngrams), stream.is_distinct.sum())
        return pa.table(
            [ngrams["site"], ngrams["parts"], ngrams["substring"], counts, totals],
            schema=counts_schema,
        )

    def count_unmarked(group: pa.Table) -> pa.Table:
        if pc.all(
            pc.struct_field(pc.list_flatten(group["blocks"]), "is_marked"), min_count=0
        ).as_py():
            return unmarked_schema.empty_table()
        hashes, counts = _TokenStream(group, rule.length).unmarked_substrings()
        is_candidate = counts >= (
            rule.section_pages if group["slices"][0].as_py() == 1 else 1
        )
        keys = group.select(["host", "slice"]).take(np.zeros(is_candidate.sum(), int))
        return pa.table(
            [*keys.columns, hashes[is_candidate], counts[is_candidate]],
            schema=unmarked_schema,
        )

    def remove_template(group: pa.Table, template: pa.Table) -> pa.Table:
        if not len(group):
            return texts_schema.empty_table()
        return pa.table(
            [group["page_id"], group["url"], _remove_template(group, template, rule)],
            schema=texts_schema,
        )

    # All four steps reuse the same shuffle, so each page is parsed and shuffled only once.
    pages_by_slice = _partition_pages_by_host(pages, slice_bytes).groupBy(
        "host", "slice"
    )

    def replicate_to_slices(ngrams: DataFrame) -> DataFrame:
        renamed = ngrams.withColumnsRenamed({"host": "site", "slices": "parts"})
        return renamed.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )

    def cogroup_with_pages(ngrams: DataFrame):
        return pages_by_slice.cogroup(ngrams.groupBy("site", "part"))

    candidates = pages_by_slice.applyInArrow(
        find_candidates, _CANDIDATE_SCHEMA
    ).distinct()
    counts = cogroup_with_pages(replicate_to_slices(candidates)).applyInArrow(
        count_candidates, _COUNT_SCHEMA
    )
    page_count = F.sum("pages")
    page_share = F.sum("pages") / F.sum("all_pages")
    classified = counts.groupBy("host", "slices", "substring").agg(
        ((page_count >= rule.pages) & (page_share >= rule.share)).alias("elsewhere"),
        ((page_count >= rule.article_pages) & (page_share >= rule.article_share)).alias(
            "in_articles"
        ),
    )
    # The number of section n-grams grows with the host, so send each only to the slices that contain it.
    section_ngrams = (
        pages_by_slice.applyInArrow(count_unmarked, _UNMARKED_SCHEMA)
        .withColumn(
            "pages", F.sum("pages").over(Window.partitionBy("site", "substring"))
        )
        .where(F.col("pages") >= rule.section_pages)
    )
    template = (
        replicate_to_slices(classified.where("elsewhere OR in_articles"))
        .unionByName(
            section_ngrams.withColumn("in_articles", F.lit(False)),
            allowMissingColumns=True,
        )
        .groupBy("site", "part", "substring")
        .agg(F.max("in_articles").alias("in_articles"))
    )
    return cogroup_with_pages(template).applyInArrow(remove_template, _TEXT_SCHEMA)
