"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, and a single scan finds the contiguous span with the
highest sum. Scores are learned from labelled pages: a word scores the probability that its token kind is
content, and a tag is penalized by the negative log probability that its kind falls inside content.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leashline.llm.corpus import with_struct_fields
from leashline.llm.examples import SampleLimits, draw_balanced_sample
from leashline.llm.html_tokens import (
    ARTICLE,
    LINK_WORDS,
    OUTSIDE,
    UNMARKED,
    WORDS,
    ParsedPage,
    Token,
    blocks,
    tokens_to_text,
)
from leashline.llm.tasks import ColumnBatch, map_partitions, map_texts

# Prior probability of being content in each zone, for plain words, link words and tags.
_PRIOR_PROBABILITIES = {
    ARTICLE: (0.999, 0.999, 0.999),
    OUTSIDE: (0.001, 0.001, 0.001),
    UNMARKED: (0.9, 0.1, 0.3),
}
_PRIOR_PSEUDOCOUNT = 10
# Caps a tag's penalty at the score of a short sentence, so that one unusual tag cannot split an article.
_MIN_TAG_PROBABILITY = 0.02
# A region scoring less than half of one high-confidence word is not treated as content.
_MIN_REGION_SCORE = 0.5


@dataclass(frozen=True)
class TokenWeights:
    """Learned scores keyed by token (zone, kind). Unseen pairs fall back to the prior."""

    learned: Mapping[tuple[str, str], float]

    def main_text(self, html: str) -> str:
        tokens = ParsedPage(html).tokens()
        weights = self.learned
        start, end, score = find_max_subarray(
            count * (weights.get((zone, kind)) or _compute_token_weight(zone, kind))
            for zone, kind, count, _ in tokens
        )
        # Keep blocks that overlap the region in full, including any leading or trailing link.
        content_blocks = (
            text
            for lo, hi, text in blocks(tokens)
            if lo < end and hi > start and not _is_menu_item(tokens[lo:hi])
        )
        return "\n".join(content_blocks) if score >= _MIN_REGION_SCORE else ""


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main `text` and its `n_chars`, extracted from each page's full `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. Null, empty or content-free pages yield an empty string, and malformed markup is
    parsed on a best-effort basis. Ties between regions go to the first. All rows are preserved, including
    duplicates. Existing `text` and `n_chars` columns are replaced; other columns pass through unchanged,
    including nulls. Empty input yields empty output.
    """

    def extract_batch(html_batch: pa.StringArray) -> ColumnBatch:
        texts = [weights.main_text(html) for html in html_batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages_df,
        map_texts(
            pages_df.sparkSession,
            col("html"),
            extract_batch,
            "text string, n_chars bigint",
        ),
    )


def train_token_weights(labelled_df: DataFrame) -> TokenWeights:
    """Learn how often each token kind falls inside the content, from rows with both `html` and `main_text`.

    Each page is counted twice: as is, and with its zone markup ignored, which provides the weights for
    pages without such markup. There are fewer than 200 kinds, since all unknown tags share one.
    """
    schema = "zone string, kind string, inside bigint, total bigint"
    partial_counts_df = map_partitions(
        labelled_df.select("html", "main_text").dropna(), _count_tokens, schema
    )
    counts = partial_counts_df.groupBy("zone", "kind").sum("inside", "total").collect()
    return TokenWeights(
        {
            (zone, kind): _compute_token_weight(zone, kind, inside, total)
            for zone, kind, inside, total in counts
        }
    )


def label_by_markup(
    pages_df: DataFrame, limits: SampleLimits = SampleLimits(rows=2_000)
) -> DataFrame:
    """Sample pages with an `<article>` or `<main>` tag and derive `main_text` from it, in place of manual labels."""

    def label_batch(html_batch: pa.StringArray) -> ColumnBatch:
        tokenized_pages = (ParsedPage(html).tokens() for html in html_batch.to_pylist())
        return {
            "main_text": [
                tokens_to_text(token for token in tokens if token.zone == ARTICLE)
                for tokens in tokenized_pages
            ]
        }

    article_pages_df = pages_df.where(col("html").rlike(r"(?i)<(article|main)[\s>]"))
    sample_df = draw_balanced_sample(
        article_pages_df.select(col("html").alias("text"), lit(1).alias("label")),
        limits,
    ).rows
    label_struct = map_texts(
        pages_df.sparkSession, col("text"), label_batch, "main_text string"
    )
    return sample_df.select(
        col("text").alias("html"), label_struct["main_text"].alias("main_text")
    ).where("main_text != ''")


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return (start, end, sum) of the first maximum-sum subarray, which is empty if no score is positive."""
    best, start, running_sum = (0, 0, 0.0), 0, 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum > best[2]:
            best = (start, end, running_sum)
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best


def _is_menu_item(block: Sequence[Token]) -> bool:
    """Return whether a block contains at least one link and otherwise only separators."""
    non_link_text = "".join(token.text for token in block if token.kind == WORDS)
    return any(token.kind == LINK_WORDS for token in block) and not any(
        map(str.isalnum, non_link_text)
    )


def _compute_token_weight(
    zone: str, kind: str, content_count: int = 0, total_count: int = 0
) -> float:
    word_prior, link_word_prior, tag_prior = _PRIOR_PROBABILITIES[zone]
    prior = {WORDS: word_prior, LINK_WORDS: link_word_prior}.get(kind, tag_prior)
    probability = (content_count + prior * _PRIOR_PSEUDOCOUNT) / (
        total_count + _PRIOR_PSEUDOCOUNT
    )
    return (
        probability
        if kind in (WORDS, LINK_WORDS)
        else math.log(max(probability, _MIN_TAG_PROBABILITY))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for html, main_text in zip(*batch.columns):
            page = ParsedPage(html.as_py())
            for tokens in (page.tokens(), page.unmarked_tokens()):
                content_range = _find_labelled_region(
                    tokens, set(main_text.as_py().split("\n"))
                )
                for index, (zone, kind, count, _) in enumerate(tokens):
                    total_counts[zone, kind] += count
                    content_counts[zone, kind] += count * (index in content_range)
    yield {
        "zone": [zone for zone, _ in total_counts],
        "kind": [kind for _, kind in total_counts],
        "inside": [content_counts[feature] for feature in total_counts],
        "total": list(total_counts.values()),
    }


def _find_labelled_region(tokens: Sequence[Token], label_lines: set[str]) -> range:
    """Return the token range that best matches the label, since its lines may also appear elsewhere, e.g. a footer."""
    scores = [0] * len(tokens)
    for start, end, text in blocks(tokens):
        sign = 1 if text in label_lines else -1
        scores[start:end] = (
            sign * token.count if token.text else 0 for token in tokens[start:end]
        )
    return range(*find_max_subarray(scores)[:2])
