"""Extract the main text of web pages by comparing pages from the same host.

A host's pages are converted to streams of word and markup tokens and concatenated. A suffix array then finds long
substrings repeated across distinct pages. Blocks covered by these substrings are dropped as site template; the unique
spans locate the article and are kept.

Pages are processed in groups of bounded size, each with its own suffix array and disjoint token ids per host. Page
counts are aggregated across groups by substring hash, so every page is compared against its entire host.
Groups are materialized once and read in place: only hashes and counts are shuffled.

Repetition alone gives both false negatives and false positives, so markup is used as a second signal. Ads and comments
vary between pages, so blocks marked up as such are dropped even when unique. Articles quote each other, so a repeated
paragraph styled like the article body is kept, unless it appears on nearly all of the host's pages.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.arrays import offsets_of, sequence_ids, run_offsets, window_hashes
from webtally.llm.columns import sanitize_text
from webtally.llm.group_counts import (
    KeyFilter,
    count_shared_keys,
    iter_single_row_batches,
)
from webtally.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    flatten_markup,
    restored_blocks,
    parse_text_blocks,
)
from webtally.llm.suffix_array import count_sharing_sequences
from webtally.llm.tasks import map_partitions, stored, materialize_bucketed, text_slices
from webtally.llm.token_streams import Stream, TokenStreams
from webtally.session import default_settings, repartition_if_small

REPEAT_TOKENS = 8
# HTML bytes per group, exceeded by at most one page. Bounds memory use without affecting the extracted text.
GROUP_BYTES = 4 << 20
# Minimum number of distinct pages for a substring to count as repeated, regardless of host size.
MIN_REPEAT_PAGES = 2
# Minimum number and fraction of a host's pages for a substring to count as sitewide.
SITEWIDE_MIN_PAGES = 5
SITEWIDE_MIN_SHARE = 0.8
# Minimum token coverage for a block to count as repeated, and minimum link density for it to count as a menu.
COVERED_SHARE = 0.8
MENU_LINK_SHARE = 0.8
# An untitled `article` element with less than this fraction of the unique text is not the main article.
TEASER_SHARE = 0.25
# Minimum number of words after a title to distinguish it from a logo with a slogan.
LEAD_WORDS = 20

HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_TEXTS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_repeated_blocks": pa.int64(),
    }
)
_GROUPS_SCHEMA = (
    "streams array<binary>, markup binary, digests array<binary>, n_tokens bigint"
)
# Each group is one large row, and by default Parquet buffers 100 rows before its first size check.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Repetition(NamedTuple):
    """Repetition statistics for a block. `uniqueness` is 1 if no other page shares any of it, 1/n if n pages share it all."""

    uniqueness: float
    is_repeated: bool
    is_everywhere: bool


def extract_main_text(
    pages: DataFrame, repeat_tokens: int = REPEAT_TOKENS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return one row per row of `pages` with `page_id`, `url`, the main `text`, `n_chars` and `n_repeated_blocks`.

    Whitespace within a block is collapsed, and blocks are joined with a space. Only `page_id`, `url` and `html` are
    read. Null or empty HTML produces empty text, and malformed or very long HTML is parsed in full. Pages without a URL
    are treated as one host. Duplicate rows and pages with identical text count once, so they don't mark each other as
    boilerplate. Ties between article candidates go to the first. Empty input returns no rows.
    """
    host = F.regexp_extract(F.lower(F.trim(sanitize_text("url"))), HOST_PATTERN, 1)
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
        host.alias("host"),
    )
    parsed = map_partitions(
        repartition_if_small(pages_with_host),
        partial(_parse_groups, repeat_tokens, group_bytes),
        _GROUPS_SCHEMA,
    )
    with default_settings(pages.sparkSession, _LARGE_ROW_WRITE_OPTIONS):
        groups = materialize_bucketed(
            parsed.withColumn("group", F.monotonically_increasing_id()),
            "group",
            "page-groups",
        )
    streams = groups.select("group", "streams").join(
        stored(_find_duplicate_pages(groups), "page-copies"), "group", "left"
    )
    n_tokens = groups.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0]
    totals = count_shared_keys(streams, partial(_count_pages, repeat_tokens), n_tokens)
    groups_with_totals = groups.select("group", "streams", "markup").join(
        totals, "group", "left"
    )
    schema = "page_id bigint, url string, text string, n_repeated_blocks bigint"
    texts = map_partitions(
        groups_with_totals, partial(_extract_groups, repeat_tokens), schema
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_repeated_blocks",
    )


def find_repetitions(
    pages: Sequence[list[Block]], repeat_tokens: int = REPEAT_TOKENS
) -> list[list[Repetition]]:
    """Compute repetition statistics for each block of each page of a single host, in memory."""
    empty = pa.array([], pa.int64())
    streams = [_page_stream("", page, repeat_tokens) for page in pages]
    offsets_by_stream = _distinct_page_offsets(streams)
    repetitions = _compute_repetitions(
        TokenStreams.of(offsets_by_stream), repeat_tokens, empty, empty
    )
    starts = (offsets_by_stream.get(stream, 0) for stream in streams)
    return [
        repetitions[start : start + len(page)] for start, page in zip(starts, pages)
    ]


def select_main_blocks(
    blocks: list[Block], repetitions: list[Repetition]
) -> list[Block]:
    """Return the blocks that make up a page's main article."""
    return [blocks[i] for i in _select_main_block_indices(blocks, repetitions)]


def _select_main_block_indices(
    blocks: list[Block], repetitions: list[Repetition]
) -> list[int]:
    # A form, or a div with a boilerplate-like name, may wrap the whole page, including the title and body.
    wrappers = {
        None,
        *(
            title.element.furniture
            for title, next_block in pairwise(blocks)
            if _is_article_title(title, next_block)
        ),
    }
    weights = {
        i: block.n_words * repetitions[i].uniqueness * max(1 - block.link_share, 0.01)
        for i, block in enumerate(blocks)
        if block.element.furniture in wrappers
    }
    if not weights:
        return []
    article_indices, body = _locate_article(blocks, weights)
    has_own_text = not all(repetitions[i].is_everywhere for i in article_indices)

    def should_keep(block: Block, repetition: Repetition) -> bool:
        element = block.element
        in_content = element.article is not None or element.in_main
        if repetition.is_everywhere and (has_own_text or not in_content):
            return False
        is_title = element.tag in HEADING_TAGS and (
            element.tag == "h1" or not element.is_styled
        )
        if block.link_share >= MENU_LINK_SHARE and not (
            is_title or (in_content and element.slot == body.slot)
        ):
            return False
        is_plain = (
            element.container.slot == body.container.slot and not element.is_styled
        )
        return (
            not repetition.is_repeated
            or is_plain
            or element.slot == body.slot
            or element.tag == "h1"
        )

    return [i for i in article_indices if should_keep(blocks[i], repetitions[i])]


def _is_article_title(title: Block, next_block: Block) -> bool:
    boilerplate = title.element.furniture
    container = title.element.container
    is_wrapped = (
        boilerplate is not None
        and boilerplate.tag in ("div", "form")
        and boilerplate is not container
    )
    has_lead = (
        next_block.element.container is container and next_block.n_words >= LEAD_WORDS
    )
    return (
        title.element.tag == "h1"
        and is_wrapped
        and (has_lead or title.element.article is not None)
    )


def _locate_article(
    blocks: list[Block], weights: dict[int, float]
) -> tuple[list[int], Element]:
    """Return the block indices around the highest-weighted span of unique text, and an element from that span."""

    def select_max_weight_group(
        indices: Iterable[int], key: Callable[[Element], object]
    ) -> list[int]:
        groups = defaultdict(list)
        for i in indices:
            groups[key(blocks[i].element)].append(i)
        return max(groups.values(), key=sum_weights, default=[])

    def sum_weights(indices: Iterable[int]) -> float:
        return sum(weights[i] for i in indices)

    candidates = [i for i in weights if blocks[i].element.in_main] or list(weights)
    title_indices = [i for i in candidates if blocks[i].element.tag == "h1"]
    article_indices = select_max_weight_group(
        (i for i in candidates if blocks[i].element.article),
        lambda element: element.article,
    )
    is_main_article = bool(set(title_indices) & set(article_indices)) or sum_weights(
        article_indices
    ) >= TEASER_SHARE * sum_weights(candidates)
    candidates = article_indices if is_main_article else candidates
    body_indices = select_max_weight_group(
        select_max_weight_group(candidates, lambda element: element.container),
        lambda element: element.slot,
    )
    body = blocks[body_indices[0]].element
    if is_main_article:
        return candidates, body

    same_path_indices = [i for i in candidates if blocks[i].element.slot == body.slot]
    ancestor = body.container
    while (
        ancestor.first_block > same_path_indices[0]
        or ancestor.end_block <= same_path_indices[-1]
    ):
        ancestor = ancestor.parent
    title_index = max(
        (i for i in title_indices if i <= same_path_indices[-1]),
        default=ancestor.first_block,
    )
    return [
        i
        for i in candidates
        if min(title_index, ancestor.first_block) <= i < ancestor.end_block
    ], body


def _token_stream(block: Block, repeat_tokens: int) -> str:
    """Return a block's markup token followed by its words, repeating the token to pad short blocks to `repeat_tokens`."""
    return (
        f"<{block.element.slot:x}> " * max(repeat_tokens - block.n_words, 1)
        + block.text
    )


def _page_stream(host: str, page: list[Block], repeat_tokens: int) -> Stream:
    return host, *(_token_stream(block, repeat_tokens) for block in page)


def _distinct_page_offsets(streams: Iterable[Stream]) -> dict[Stream, int]:
    """Map each distinct non-empty page to the offset of its first block, in order of first occurrence."""
    distinct = [stream for stream in dict.fromkeys(streams) if len(stream) > 1]
    return dict(
        zip(distinct, offsets_of([len(stream) - 1 for stream in distinct]).tolist())
    )


def _digest(stream: Stream) -> bytes:
    """Hash a page stream. Newline is a safe delimiter because neither blocks nor the JSON-quoted host contain one."""
    return xxhash.xxh3_128_digest(
        "\n".join((json.dumps(stream[0]), *stream[1:])).encode()
    )


def _compute_repetitions(
    streams: TokenStreams, repeat_tokens: int, keys: pa.Array, counts: pa.Array
) -> list[Repetition]:
    """Compute repetition statistics for each block in a group.

    `keys` are the substring and host hashes shared with other groups, and `counts` are their global page counts.
    """
    offsets = streams.page_offsets()
    block_offsets = streams.tokens.offsets
    page_lengths = np.diff(offsets)
    block_indices = sequence_ids(block_offsets)

    def lookup_counts(hashes: np.ndarray) -> np.ndarray:
        return (
            counts.take(pc.index_in(hashes.view(np.int64), keys))
            .fill_null(0)
            .to_numpy()
        )

    def average_by_block(values: np.ndarray) -> np.ndarray:
        return np.bincount(block_indices, values) / np.diff(block_offsets)

    _, host_indices, local_page_counts = np.unique(
        streams.hosts, return_inverse=True, return_counts=True
    )
    symbols = (
        np.repeat(host_indices * len(streams.tokens.vocabulary), page_lengths)
        + streams.tokens.entries
    )
    totals = lookup_counts(window_hashes(streams.hashes(), offsets, repeat_tokens))
    page_frequency = count_sharing_sequences(symbols, offsets, repeat_tokens, totals)
    host_page_counts = np.repeat(
        np.maximum(local_page_counts[host_indices], lookup_counts(streams.hosts)),
        page_lengths,
    )
    is_repeated = average_by_block(page_frequency >= MIN_REPEAT_PAGES) >= COVERED_SHARE
    is_sitewide = (
        average_by_block(
            page_frequency
            >= np.maximum(SITEWIDE_MIN_PAGES, SITEWIDE_MIN_SHARE * host_page_counts)
        )
        >= COVERED_SHARE
    )
    return list(
        map(
            Repetition,
            average_by_block(1 / page_frequency).tolist(),
            is_repeated.tolist(),
            is_sitewide.tolist(),
        )
    )


def _parse_groups(
    repeat_tokens: int, group_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row_slice in text_slices(batch["html"])
        for row in batch[row_slice].to_pylist()
    )
    for group in _group_rows_by_size(rows, group_bytes):
        streams, markup = [], []
        for row in group:
            page = parse_text_blocks(row["html"])
            streams.append(_page_stream(row["host"], page, repeat_tokens))
            markup.append((row["page_id"], row["url"], flatten_markup(page)))
        offsets_by_stream = _distinct_page_offsets(streams)
        pages = [
            (*page, offsets_by_stream.get(stream, 0))
            for page, stream in zip(markup, streams)
        ]
        encoded = TokenStreams.of(offsets_by_stream)
        digests = pa.array(
            [list(map(_digest, offsets_by_stream))], pa.list_(pa.binary())
        )
        columns = [
            [encoded.packed()],
            [_compress_json(pages)],
            digests,
            [len(encoded.tokens.entries)],
        ]
        yield pa.record_batch(columns, ["streams", "markup", "digests", "n_tokens"])


def _group_rows_by_size(rows: Iterable[dict], group_bytes: int) -> Iterator[list[dict]]:
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row["html"].encode()) + 256
        if size >= group_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def _compress_json(values: list) -> bytes:
    return zstandard.compress(
        json.dumps(values, ensure_ascii=False, separators=(",", ":")).encode()
    )


def _decompress_json(column: pa.Array) -> list:
    return json.loads(zstandard.decompress(column[0].as_py()))


def _find_duplicate_pages(groups: DataFrame) -> DataFrame:
    """For each `group`, return the indices of its distinct pages that also appear in an earlier group."""
    pages = groups.select("group", F.posexplode("digests").alias("number", "digest"))
    ranked = pages.withColumn(
        "rank", F.row_number().over(Window.partitionBy("digest").orderBy("group"))
    )
    return (
        ranked.filter("rank > 1")
        .groupBy("group")
        .agg(F.collect_list("number").alias("copies"))
    )


def _count_pages(
    repeat_tokens: int, group: pa.RecordBatch, due: KeyFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's substring and host hashes that pass the `due` filter, with page counts excluding `copies`."""
    streams = TokenStreams.unpacked(group["streams"][0].as_py())
    hosts = streams.hosts.view(np.int64)
    tokens = streams.hashes()
    offsets = streams.page_offsets()
    token_to_page = sequence_ids(offsets)
    is_full_window = (
        np.arange(len(tokens)) + repeat_tokens <= offsets[1:][token_to_page]
    )
    keys = np.concatenate(
        [
            window_hashes(tokens, offsets, repeat_tokens).view(np.int64)[
                is_full_window
            ],
            hosts,
        ]
    )
    page_indices = np.concatenate(
        [token_to_page[is_full_window], np.arange(len(hosts))]
    )
    in_current_pass = due(keys)
    keys, key_indices = np.unique(keys[in_current_pass], return_inverse=True)
    page_indices = page_indices[in_current_pass]
    is_counted = ~np.isin(np.arange(len(hosts)), group["copies"].flatten().to_numpy())
    key_page_pairs = np.sort(
        (key_indices << 32 | page_indices)[is_counted[page_indices]]
    )
    return keys, np.bincount(
        key_page_pairs[run_offsets(key_page_pairs)[:-1]] >> 32, minlength=len(keys)
    )


def _extract_groups(
    repeat_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in iter_single_row_batches(batches):
        streams = TokenStreams.unpacked(group["streams"][0].as_py())
        repetitions = _compute_repetitions(
            streams, repeat_tokens, group["keys"].flatten(), group["counts"].flatten()
        )
        page_ids, urls, markup, starts = zip(*_decompress_json(group["markup"]))
        articles, repeated_block_counts = [], []
        for blocks, start in zip(map(restored_blocks, markup), starts):
            page_repetitions = repetitions[start : start + len(blocks)]
            articles.append(
                [
                    (start + i, blocks[i].n_words)
                    for i in _select_main_block_indices(blocks, page_repetitions)
                ]
            )
            repeated_block_counts.append(
                sum(repetition.is_repeated for repetition in page_repetitions)
            )
        yield pa.record_batch(
            [page_ids, urls, streams.texts(articles), repeated_block_counts],
            schema=_TEXTS_SCHEMA,
        )
