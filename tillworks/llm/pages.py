"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages on the same host with similar paths share a template, so lines that appear in both, in the
same order, are boilerplate. Diffing cannot detect boilerplate whose text varies between pages,
such as adverts and comments; `markup` filters that out beforehand.
"""

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.alignment import align
from tillworks.llm.batches import Columns, make_batched_udf, map_slices, to_numpy
from tillworks.llm.documents import text_or_empty
from tillworks.llm.markup import read_lines
from tillworks.operators.ordered import running_totals
from tillworks.sources.scratch import Workspace

# A neighbour containing this fraction of a page's text may be another version of the same article.
SAME_ARTICLE_THRESHOLD = 0.95

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)([^#]*)"
_LINES_SCHEMA = "ARRAY<STRUCT<text: STRING, place: BIGINT, in_article: BOOLEAN, is_plain_prose: BOOLEAN>>"
_SHARED_LINES_SCHEMA = (
    "layout BINARY, closeness INT, shared ARRAY<INT>, witness_rank BIGINT"
)
_CONFIRMED_LINES_SCHEMA = "layout BINARY, shared ARRAY<INT>"


class _Page(NamedTuple):
    layout: bytes
    path: str
    lines: np.ndarray


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_template_lines` for every input row.

    The input needs `page_id`, `url` and `html`. Each host's pages are sorted by path, and each page
    is aligned with the previous or next one, whichever has the longer common path prefix (the
    previous one on a tie). Shared lines are removed, except from the body text of a marked-up
    article, which may quote its neighbour. The remaining blocks are joined with blank lines.

    A neighbour containing nearly all of a page's text is either a version of the same article or a
    different short article in a large template. To distinguish the two, the page is also compared
    with a reference page, offset by half the host's page count. Shared lines that also appear there
    are removed, unless the reference page is itself a version of the article with the same path,
    ignoring the query string.

    Pages with identical lines are deduplicated before alignment, so copies and duplicate rows never
    remove each other's text. A page with no host or no neighbour is filtered by its markup only.
    Pages with null or empty HTML produce empty text and are never used as neighbours.
    """
    parse_udf = make_batched_udf(
        pages_df.sparkSession,
        lambda html: map(read_lines, to_numpy(html)),
        _LINES_SCHEMA,
    )
    url = F.col("url").cast("string")
    parsed_df = pages_df.select(
        "page_id",
        "url",
        F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        parse_udf(text_or_empty("html")).alias("lines"),
    )
    parsed_df = parsed_df.withColumn("outline", F.transform("lines", _fingerprint_line))
    parsed_df = parsed_df.withColumn(
        "layout", F.unhex(F.md5(F.to_json(F.struct("host", "outline"))))
    )
    # Only line hashes are sorted and paired. Parsing twice is cheaper than materializing the text.
    with Workspace(pages_df.sparkSession) as workspace:
        layouts_df = workspace.store(_distinct_layouts(parsed_df))
        template_df = workspace.keep(
            _find_template_lines(
                workspace, workspace.store(_rank_pages_by_path(layouts_df))
            )
        )

    template_lines = F.coalesce("shared", F.array())
    positions = F.slice(F.sequence(F.lit(0), F.size("texts")), 1, F.size("texts"))
    content_lines = F.transform(
        F.array_except(positions, template_lines), lambda i: F.col("texts")[i]
    )
    texts_df = parsed_df.select(
        "page_id", "url", "layout", F.col("lines.text").alias("texts")
    )
    # The template table grows with the input, so don't broadcast it. A hash join avoids a sort.
    return texts_df.join(template_df.hint("shuffle_hash"), "layout", "left").select(
        "page_id",
        "url",
        F.array_join(content_lines, "\n\n").alias("text"),
        F.size(template_lines).cast("long").alias("n_template_lines"),
    )


def _fingerprint_line(line: Column) -> Column:
    """Replace a line's text with its hash and length."""
    text = line["text"]
    hashed = line.withField("hash", F.xxhash64(text)).withField(
        "length", F.length(text)
    )
    return hashed.dropFields("text")


def _distinct_layouts(parsed_df: DataFrame) -> DataFrame:
    first_page = F.min(F.struct("host", "path", "outline")).alias("first")
    layouts_df = parsed_df.filter(F.isnotnull("host")).groupBy("layout").agg(first_page)
    return layouts_df.select("layout", "first.*").filter(F.size("outline") > 0)


def _rank_pages_by_path(layouts_df: DataFrame) -> DataFrame:
    """Rank each host's pages by path, in slices, since the data may be skewed towards one host."""
    counts_df = layouts_df.withColumn("pages", F.lit(1))
    ranked_df = running_totals(counts_df, ["host"], ["path", "layout"], ["pages"])
    page = F.struct("layout", "path", "outline").alias("page")
    return ranked_df.select(
        "host", F.col("pages_before").alias("rank"), "pages_total", page
    )


def _find_template_lines(workspace: Workspace, ranked_df: DataFrame) -> DataFrame:
    """Find the positions of each `layout`'s template lines by comparing it with its neighbours."""
    next_pages_df = ranked_df.select("host", F.col("rank") - 1, "page").toDF(
        "host", "rank", "next"
    )
    # Versions of an article sort together, so the farthest page is the least likely to be one.
    farthest_rank = F.expr("(rank + 1 + pages_total DIV 2) % pages_total")
    pairs_df = ranked_df.join(next_pages_df, ["host", "rank"])
    pairs_df = pairs_df.withColumn(
        "witness_rank", F.when(F.col("pages_total") > 2, farthest_rank)
    )
    aligned_df = workspace.store(
        map_slices(pairs_df, _align_neighbours, _SHARED_LINES_SCHEMA, "host")
    )
    nearest_shared = F.max_by("shared", "closeness").alias("shared")
    unambiguous_df = (
        aligned_df.filter(F.isnull("witness_rank"))
        .groupBy("layout")
        .agg(nearest_shared)
    )

    ambiguous_df = aligned_df.filter(F.isnotnull("witness_rank"))
    ambiguous_df = ambiguous_df.join(
        ranked_df.select("page.layout", "host", "page"), "layout"
    )
    references_df = ranked_df.select("host", "rank", "page").toDF(
        "host", "witness_rank", "witness"
    )
    ambiguous_df = ambiguous_df.join(references_df, ["host", "witness_rank"])
    template_df = unambiguous_df.union(
        map_slices(ambiguous_df, _confirm_shared_lines, _CONFIRMED_LINES_SCHEMA, "host")
    )
    shared = F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared")
    return template_df.filter(F.size("shared") > 0).groupBy("layout").agg(shared)


def _align_neighbours(pairs: pa.RecordBatch) -> Columns:
    """Align each adjacent pair once, adding a reference page's rank to ambiguous matches."""
    result = {"layout": [], "closeness": [], "shared": [], "witness_rank": []}
    reference_ranks = pairs["witness_rank"].to_pylist()
    for *pages, reference_rank in zip(
        _unpack_pages(pairs["page"]), _unpack_pages(pairs["next"]), reference_ranks
    ):
        prefix_length = len(commonprefix([page.path for page in pages]))
        for page_index, shared in enumerate(
            align(*[page.lines["hash"] for page in pages])
        ):
            page = pages[page_index]
            removable = _get_removable_lines(page.lines, shared)
            is_unambiguous = not _is_same_article(page, shared)
            if is_unambiguous or (removable and reference_rank is not None):
                result["layout"].append(page.layout)
                result["closeness"].append(2 * prefix_length + page_index)
                result["shared"].append(removable)
                result["witness_rank"].append(
                    None if is_unambiguous else reference_rank
                )
    return result


def _confirm_shared_lines(doubtful: pa.RecordBatch) -> Columns:
    """Return the lines that each page shares with both its neighbour and its reference page."""
    result = {"layout": [], "shared": []}
    pages = _unpack_pages(doubtful["page"])
    references = _unpack_pages(doubtful["witness"])
    for page, reference, shared in zip(
        pages, references, doubtful["shared"].to_pylist()
    ):
        reference_matches, _ = align(page.lines["hash"], reference.lines["hash"])
        same_path = page.path.partition("?")[0] == reference.path.partition("?")[0]
        if not (same_path and _is_same_article(page, reference_matches)):
            result["layout"].append(page.layout)
            result["shared"].append(np.intersect1d(shared, reference_matches).tolist())
    return result


def _is_same_article(page: _Page, shared: np.ndarray) -> bool:
    return (
        page.lines["length"][shared].sum()
        >= SAME_ARTICLE_THRESHOLD * page.lines["length"].sum()
    )


def _unpack_pages(pages: pa.StructArray) -> Iterator[_Page]:
    outlines = pages.field("outline")
    flattened = outlines.flatten()
    lines = np.rec.fromarrays(
        [to_numpy(field) for field in flattened.flatten()], names=flattened.type.names
    )
    lines_per_page = np.split(
        np.asarray(lines), np.cumsum(to_numpy(outlines.value_lengths()))
    )
    return map(
        _Page,
        to_numpy(pages.field("layout")),
        to_numpy(pages.field("path")),
        lines_per_page,
    )


def _get_removable_lines(lines: np.ndarray, shared: np.ndarray) -> list[int]:
    """Return the positions of shared lines, excluding article body text.

    A line in an article is body text if it is plain prose or has the `place` of an unshared line.
    """
    if not len(shared):
        return []
    in_content_location = np.isin(lines["place"], np.delete(lines["place"], shared))
    is_body_text = lines["in_article"] & (lines["is_plain_prose"] | in_content_location)
    return shared[~is_body_text[shared]].tolist()
