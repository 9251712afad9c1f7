"""Main text extraction for web pages: a conditional random field labels each leaf block as content or boilerplate."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import crf
from fleetlake.llm.html_blocks import CONTENT, Block, Element, extract_leaf_blocks
from fleetlake.llm.layouts import generate_example_pages
from fleetlake.llm.texts import map_texts, make_batch_mapper, sanitize_text

_MAX_CHAIN_BLOCKS = 32
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


def _is_title_candidate(element: Element) -> bool:
    """Check whether the element is an `h1` heading other than the site name."""
    return element.block_tag == "h1" and (
        CONTENT in element.parts or "header" not in element.parts
    )


def _title_proximity(element: Element, title: Element) -> str:
    """Encode the title's distance to the nearest common container, and whether it is the element's direct parent."""
    ancestor = next(
        (
            container_id
            for container_id in title.containers[:2]
            if container_id in element.containers
        ),
        None,
    )
    return (
        "far"
        if ancestor is None
        else f"{title.containers.index(ancestor)}:{element.containers[0] == ancestor}"
    )


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Extract language-independent features from each block's ancestors, text and position on the page."""
    if not blocks:
        return []
    containers = [block.element.containers[0] for block in blocks]
    non_link_chars = Counter()
    for container, block in zip(containers, blocks):
        non_link_chars[container] += len(block.text) - block.link_chars
    max_non_link_chars = max(1, *non_link_chars.values())
    headings = [
        idx for idx, block in enumerate(blocks) if _is_title_candidate(block.element)
    ]
    # The title is the `h1` next to the most non-link text. If there is none, fall back to where that text begins.
    span = 2 if headings else 1
    title_idx = max(
        headings or range(len(blocks)),
        key=lambda i: max(map(non_link_chars.get, containers[i : i + span])),
    )
    title = blocks[title_idx].element
    has_article = any("article" in block.element.tags for block in blocks)
    has_content = any(CONTENT in block.element.parts for block in blocks)

    def build_features(
        idx: int, text: str, link_chars: int, element: Element
    ) -> list[str]:
        # A name such as "with-sidebar" is a weak boilerplate signal on an element that also contains the title.
        boilerplate = element.parts - title.parts - {CONTENT}
        part = element.part if element.part in (*boilerplate, CONTENT) else ""
        return [
            "bias",
            f"tag:{element.block_tag}",
            *(f"under:{tag}" for tag in sorted(element.tags - {"html", "body"})),
            *(f"within:{name}:{name in boilerplate}" for name in sorted(element.parts)),
            f"part:{part}:{CONTENT in element.parts}:{element.block_tag in ('h1', 'h2')}",
            f"clutter:{bool(boilerplate)}:{bool(headings)}",
            f"article:{has_article}:{'article' in element.tags}",
            f"content:{has_content}:{CONTENT in element.parts}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"links:{-(-3 * link_chars // len(text))}",
            f"sentence:{text.endswith(_SENTENCE_ENDS)}",
            f"copyright:{'©' in text}",
            f"prose:{4 * non_link_chars[containers[idx]] // max_non_link_chars}",
            f"alone:{non_link_chars[containers[idx]] == len(text) - link_chars}",
            f"title:{bool(headings)}:{idx >= title_idx}:{_title_proximity(element, title)}",
            (
                crf.BOUNDARY
                if containers[idx] != containers[max(idx - 1, 0)]
                else "continues"
            ),
        ]

    return [build_features(idx, *block) for idx, block in enumerate(blocks)]


def _labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Which blocks the page's own tags mark as its article, leaving out named clutter inside it."""
    content_tag = (
        "article"
        if any("article" in block.element.tags for block in blocks)
        else "main"
    )
    return [
        content_tag in block.element.tags and block.element.parts <= {CONTENT, "header"}
        for block in blocks
    ]


def _labels_from_main_text(blocks: Sequence[Block], main_text: str) -> list[bool]:
    """Label blocks that match a line of `main_text` as content. Each line matches at most one block."""
    remaining_counts = Counter(main_text.split("\n"))
    labels = []
    for block in blocks:
        labels.append(remaining_counts[block.text] > 0)
        remaining_counts[block.text] -= 1
    return labels


def build_training_chains(
    pages: Iterable[tuple[str, str | None]],
) -> Iterator[tuple[crf.Features, list[bool]]]:
    """Yield training chains of bounded length from (HTML, main text) pairs, skipping unlabelled pages."""
    for html, main_text in pages:
        blocks = extract_leaf_blocks(html)
        labels = (
            _labels_from_markup(blocks)
            if main_text is None
            else _labels_from_main_text(blocks, main_text)
        )
        features = (
            extract_block_features(blocks) if any(labels) or main_text == "" else []
        )
        for start in range(0, len(features), _MAX_CHAIN_BLOCKS):
            yield features[start : start + _MAX_CHAIN_BLOCKS], labels[
                start : start + _MAX_CHAIN_BLOCKS
            ]


def fit_extractor(
    pages: DataFrame, sample_size: int = 300, examples: int = 600
) -> crf.LinearChainCRF:
    """Train on a sample of `pages` (`page_id`, `html`, `main_text`) and synthetic pages from `generate_example_pages`.

    `main_text` is the label: the article's blocks, one per line. If it is null, labels come from the page's `article`
    or `main` element, if any. About `sample_size` pages are sampled by id hash, and at most that many chains of up to
    32 blocks are collected to the driver. If no page is usable, the model is trained on the synthetic pages only.
    """

    def build_chain_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for features, labels in build_training_chains(
                zip(batch["html"].to_pylist(), batch["main_text"].to_pylist())
            ):
                yield pa.record_batch({"features": [features], "labels": [labels]})

    sampled_df = pages.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < sample_size
    )
    labelled_df = sampled_df.select(
        sanitize_text("html").alias("html"), F.col("main_text").cast("string")
    )
    chains_df = labelled_df.mapInArrow(
        build_chain_batches, "features array<array<string>>, labels array<boolean>"
    )
    sampled_chains = chains_df.orderBy(F.xxhash64("features", "labels")).take(
        sample_size
    )
    return crf.train(
        [*sampled_chains, *build_training_chains(generate_example_pages(examples))]
    )


def main_text(html: str, model: crf.LinearChainCRF) -> str:
    """Return the text of the blocks that the model classifies as content, one block per line."""
    blocks = extract_leaf_blocks(html)
    return "\n".join(
        block.text
        for block, label in zip(blocks, model.decode(extract_block_features(blocks)))
        if label
    )


def extract_main_text(
    pages: DataFrame,
    model: crf.LinearChainCRF,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns and the main `text` extracted from each row's full `html`.

    The text is empty if the page is null, empty or has no article. Malformed HTML is parsed on a best-effort basis.
    """
    source_df = pages.select(*keep, F.col("html").alias("text"))
    return map_texts(
        source_df,
        lambda: make_batch_mapper(lambda html: (main_text(html, model),)),
        "text string",
        keep,
    )
