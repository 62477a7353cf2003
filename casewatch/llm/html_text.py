"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per block element. Menus, forms and other boilerplate
produce no text, and transitions between containers produce blank lines. Text density is the sum
of text lengths over a sliding window of lines. Body text appears as a dense block, which starts
where the density rises sharply and ends where it drops to zero. The text in that range is kept.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from casewatch.llm.markup import Line, extract_text_lines
from casewatch.llm.tables import sanitise_text
from casewatch.llm.tasks import Columns, map_texts

# A block containing the headline outranks blocks with up to this many times as much text.
_HEADLINE_FACTOR = 4
# A container with the headline and over this share of the text is assumed to hold the whole article.
_ARTICLE_SHARE = 1 / 3


@dataclass(frozen=True)
class DenseTextBlock:
    """Consecutive lines with non-zero text density, and their peak sliding-window sum."""

    lines: list[Line]
    peak: int

    @property
    def mass(self) -> int:
        return sum(line.weight for line in self.lines)

    @property
    def container(self) -> tuple:
        """The container type that holds the most body text in this block."""
        weights = Counter()
        for line in self.lines:
            weights[line.kinds] += 0 if line.headline else line.weight
        return max(weights, key=weights.get)

    @property
    def is_marked(self) -> bool:
        """Whether the markup identifies any of these lines as article or headline content."""
        return any(line.article or line.headline for line in self.lines)


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, surge_chars: int = 80
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` for each input row.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document
    order with single spaces. Pages are never truncated, and malformed markup is tolerated. Null,
    empty and boilerplate-only pages produce an empty string. Ties for the main block go to the
    first one. Null ids, null urls and duplicate rows pass through, other columns are ignored, and
    an empty input returns no rows. No shuffle is required.
    """
    html_df = pages.select(col("page_id").cast("bigint"), "url", sanitise_text("html"))
    extract_fn = partial(
        _extract_batch, window_lines=window_lines, surge_chars=surge_chars
    )
    text_df = map_texts(
        html_df, extract_fn, "page_id bigint, url string, text string", column="html"
    )
    return text_df.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str, window_lines: int = 3, surge_chars: int = 80) -> str:
    """Extract the main text from one HTML page.

    Among blocks with the same container type as the main block, keep everything from the first
    qualifying block to the last. A block qualifies if its density reaches ``surge_chars``, or the
    page's peak if that is lower. Blocks marked as article or headline qualify at any density.
    """
    blocks = _find_dense_blocks(
        _insert_blank_lines(
            _select_article_lines(extract_text_lines(html)), window_lines
        ),
        window_lines,
    )
    if not blocks:
        return ""
    threshold = min(surge_chars, max(block.peak for block in blocks))
    main_block = max(
        (block for block in blocks if block.peak >= threshold), key=_score_block
    )
    candidates = [block for block in blocks if block.container == main_block.container]
    qualifying_indices = [
        i
        for i, block in enumerate(candidates)
        if block.peak >= threshold or block.is_marked
    ]
    content_blocks = candidates[qualifying_indices[0] : qualifying_indices[-1] + 1]
    return " ".join(line.text for block in content_blocks for line in block.lines)


def _select_article_lines(lines: list[Line]) -> list[Line]:
    """Select the lines in the smallest container holding the article, if the markup declares none.

    Containers with the same tag and names are also included. Unnamed containers are never matched
    by tag alone.
    """
    body_lines = [line for line in lines if not line.headline]
    weights = Counter()
    threshold = _ARTICLE_SHARE * sum(line.weight for line in body_lines)
    for line in body_lines:
        weights.update(dict.fromkeys(line.path, line.weight))
    candidates = [
        (weights[node_id], -node_id, kind)
        for line in lines
        if line.headline and not line.article
        for node_id, kind in zip(line.path, line.kinds)
        if weights[node_id] > threshold
    ]
    if not candidates:
        return lines
    _, node_id, kind = min(candidates)
    return [
        line
        for line in lines
        if (kind in line.kinds if " " in kind else -node_id in line.path)
    ]


def _score_block(hill: DenseTextBlock) -> int:
    return hill.mass * (
        _HEADLINE_FACTOR if any(line.headline for line in hill.lines) else 1
    )


def _insert_blank_lines(lines: list[Line], window_lines: int) -> list[Line | None]:
    """Insert blank lines according to DOM distance, so that two tree steps fill one window."""
    padded_lines: list[Line | None] = lines[:1]
    for prev_line, line in zip(lines, lines[1:]):
        if prev_line.article != line.article:
            distance = 2
        elif line.article or prev_line.kinds == line.kinds or prev_line.headline:
            distance = 0
        else:
            common_depth = len(commonprefix([prev_line.path, line.path]))
            distance = min(2, len(prev_line.path) + len(line.path) - 2 * common_depth)
        padded_lines += [None] * (distance * window_lines // 2)
        padded_lines.append(line)
    return padded_lines


def _find_dense_blocks(
    lines: list[Line | None], window_lines: int
) -> list[DenseTextBlock]:
    """Split lines into blocks wherever the next ``window_lines`` lines have zero total weight."""
    prefix_sums = [0, *accumulate(line.weight if line else 0 for line in lines)]
    prefix_sums += prefix_sums[-1:] * window_lines
    densities = [
        prefix_sums[i + window_lines] - prefix_sums[i] for i in range(len(lines))
    ]
    blocks = []
    for has_text, group in groupby(zip(densities, lines), key=lambda pair: pair[0] > 0):
        if has_text:
            block_densities, block_lines = zip(*group)
            start = next(
                i for i, line in enumerate(block_lines) if line and line.weight
            )
            blocks.append(
                DenseTextBlock(
                    [line for line in block_lines[start:] if line], max(block_densities)
                )
            )
    return blocks


def _extract_batch(
    batch: pa.RecordBatch, window_lines: int, surge_chars: int
) -> Columns:
    texts = [
        main_text(html, window_lines, surge_chars) for html in batch["html"].to_pylist()
    ]
    return [batch["page_id"], batch["url"], texts]
