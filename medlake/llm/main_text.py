"""Main text of web pages, found where most pages of a host keep it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.html_blocks import Block, blocks_of
from medlake.llm.sized import counted
from medlake.session import write_checkpoint

#: What a container counts of the text of those inside it, so that one holding a whole article in parts wins over each part.
INNER_SHARE = 0.6


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the article of every page: no menus, headers, footers, sidebars, notices, adverts, forms, code or comments.

    Every page scores its containers by the text they hold outside links and
    votes for the path of the best; each host's path with the highest sum of
    votes is then read from all its pages.  A page without text there uses its own
    best container.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, one per line,
    white space within a block made single blanks) and ``n_chars``, one row per
    row of ``pages``.  A null or empty page has an empty text.  Pages without url
    count as one host.  Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: dict[tuple[str, str], int] = defaultdict(int)
            for name, page in zip(batch.host, batch.html, strict=True):
                blocks, paths = blocks_of(page)
                best, score = _best_container(blocks, len(paths))
                if score > 0:
                    votes[name, paths[best]] += round(score)
            yield pd.DataFrame([(*key, n) for key, n in votes.items()], columns=["host", "path", "votes"])

    votes = pages.select("host", "html").mapInPandas(vote, "host string, path string, votes long")
    sums = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = write_checkpoint(
        sums.groupBy("host").agg(F.max(F.struct("votes", "path")).getField("path").alias("path"))
    )

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [_text_at(page, path) for page, path in zip(batch.html, batch.path, strict=True)]
            yield pd.DataFrame({"page_id": batch.page_id.astype("Int64"), "url": batch.url, "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.join(counted(winners), "host", "left").select("page_id", "url", "html", "path").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long"
    )


def _best_container(blocks: list[Block], n_containers: int) -> tuple[int, float]:
    """Number and score of the container with the most text of its own, counting inner ones in part."""
    scores = [0.0] * n_containers
    for block in blocks:
        worth = float(max(0, len(block.text) - 2 * block.linked))
        for container in reversed(block.containers):
            scores[container] += worth
            worth *= INNER_SHARE
    best = max(range(n_containers), key=lambda i: (scores[i], i))
    return best, scores[best]


def _text_at(page: str | None, path: str | None) -> str:
    blocks, paths = blocks_of(page)
    wanted = {i for i, own in enumerate(paths) if own == path}
    chosen = [block.text for block in blocks if not wanted.isdisjoint(block.containers)]
    if not chosen and blocks:
        best, _ = _best_container(blocks, len(paths))
        chosen = [block.text for block in blocks if best in block.containers]
    return "\n".join(chosen)
