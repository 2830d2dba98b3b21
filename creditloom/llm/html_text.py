"""Extract the main text of web pages using the line-block distribution method.

Stripping a page's markup produces a sequence of lines: long, closely spaced ones for the article,
and short or blank ones for menus and nested containers. Text density, the weighted text length
summed over a sliding window of lines, rises sharply where an article begins and drops to zero
where it ends. The region between those two points is extracted.

Pages are processed independently within Arrow batches, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.html_lines import Line, strip_markup

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 160
# Regions scoring below this fraction of the top score are dropped as teasers, comments or small print.
MIN_REGION_SHARE = 0.5
# Score multiplier for a region that contains the page's headline.
HEADLINE_FACTOR = 4


def extract_main_text(
    pages: DataFrame,
    window_size: int = WINDOW_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add a ``text`` column by applying :func:`extract_article_text` to the ``html`` column.

    Null, empty or boilerplate-only pages produce an empty string. Duplicate rows produce the same text.
    Malformed markup is parsed on a best-effort basis, in linear time.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_article_text(html.as_py() or "", window_size, density_threshold)
                for html in html_batch
            ),
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def extract_article_text(
    html: str,
    window_size: int = WINDOW_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Return a page's article as whitespace-normalized text blocks separated by blank lines.

    A region is dense if the total weight of ``window_size`` consecutive lines reaches ``density_threshold``.
    If no window reaches it, the page's peak density is used as the threshold instead.
    """
    lines = strip_markup(html)
    regions = [
        lines[region]
        for region in find_dense_regions(
            [line.weight for line in lines], window_size, density_threshold
        )
    ]
    scores = [_score_region(region) for region in regions]
    min_score = MIN_REGION_SHARE * max(scores, default=0)
    content_regions = (
        region for region, score in zip(regions, scores) if score >= min_score
    )
    return "\n\n".join(
        line.text for region in content_regions for line in region if line.text
    )


def find_dense_regions(
    weights: Sequence[int], window_size: int, density_threshold: int
) -> Iterator[slice]:
    """Yield a line slice for each run of nonzero density that reaches the threshold (capped at the peak density)."""
    prefix_sums = [0, *accumulate([*weights, *[0] * window_size])]
    densities = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window_size:])
    ]
    density_threshold = max(1, min(density_threshold, max(densities)))
    region_start, reached_threshold = 0, False
    for index, density in enumerate(densities):
        if density == 0:
            if reached_threshold:
                yield slice(region_start, index)
            region_start, reached_threshold = index + 1, False
        elif density >= density_threshold:
            reached_threshold = True


def _score_region(region: Sequence[Line]) -> int:
    weight = sum(line.weight for line in region)
    return (
        weight * HEADLINE_FACTOR if any(line.is_headline for line in region) else weight
    )
