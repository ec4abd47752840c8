"""Audit term distribution divergence between the sources of each language.

Each source, and each language as a whole, has a smoothed distribution over the language's vocabulary. Two
distributions are compared by triangular discrimination, the sum of (p - q)^2 / (p + q) (Topsoe, "Some Inequalities
for Information Divergence and Related Measures of Discrimination", 2000). Probabilities are integers in parts per
billion, so the results are exact and independent of summation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.expressions import or_empty, total
from dealwright.llm.tasks import map_groups
from dealwright.llm.term_counts import count_terms
from dealwright.operators.skew import skew_safe_join
from dealwright.sources.files import materialize

MIN_DOCUMENTS = 10
SMOOTHING = 2
TOP_TERMS = 10
PROBABILITY_SCALE = 1_000_000_000

# Sources are compared in tiles of about TILE_TERMS terms by 2 * TILE_SOURCES sources, regardless of input size.
TILE_TERMS = 4096
TILE_SOURCES = 128


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` for each source in ``(doc_id, text, lang, source)``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents. In a source or
    language with N occurrences of vocabulary terms, a term that occurs ``count`` times has probability
    p = 1 + floor(PROBABILITY_SCALE * (count + smoothing) / (N + smoothing * V)). The divergence of two probabilities
    is f = floor((p - q)^2 / (p + q)).

    - Part ``pair`` lists every other source of the language, with f summed over the vocabulary (0 if it is empty).
    - Part ``term`` lists the top ``top_terms`` terms by f that occur in the source and are more probable there than
      in its language.

    Ranks start at 1 within each source and part, ordered by value descending, then by item in UTF-8 order. Null
    texts, languages and sources are treated as empty strings, and a source with no terms still gets ``pair`` rows.
    Long texts, null ids and duplicate rows are handled as in :func:`count_terms`. Other columns are ignored, and
    empty input produces empty output.
    """
    if min(min_documents, smoothing) < 1:
        raise ValueError("min_documents and smoothing must be at least 1")
    terms = materialize(
        count_terms(docs, min_documents).withColumn(
            "lang_count", total(F.col("counts"))
        )
    )
    term_counts = terms.selectExpr(
        "lang",
        "term",
        "lang_count",
        "inline(arrays_zip(sources, counts)) AS (source, count)",
    )
    group_totals = materialize(_compute_group_totals(docs, terms, term_counts))

    def probability_sql(count_expr: str, total_expr: str) -> str:
        """Build the smoothed probability SQL. Decimals are slow, so use them only where a long would overflow."""
        denominator = f"greatest({total_expr} + {smoothing} * n_terms, {smoothing})"
        as_long, as_decimal = (
            f"({PROBABILITY_SCALE} * cast({count_expr} + {smoothing} AS {data_type})) div {denominator}"
            for data_type in ("bigint", "decimal(19, 0)")
        )
        return f"1 + if({count_expr} + {smoothing} < {2**63 // PROBABILITY_SCALE}, {as_long}, {as_decimal})"

    term_probs = skew_safe_join(
        term_counts, group_totals, ["lang", "source"], "inner", spread_by=["term"]
    ).selectExpr(
        "*",
        f"{probability_sql('count', 'n_uses')} AS p",
        f"{probability_sql('lang_count', 'lang_uses')} AS q",
    )
    overrepresented = term_probs.filter("p > q").selectExpr(
        "lang", "source", "term AS item", "((p - q) * (p - q)) div (p + q) AS value"
    )
    pairs = _compute_pairwise_divergences(
        term_probs,
        group_totals.selectExpr("*", f"{probability_sql('0', 'n_uses')} AS p"),
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(overrepresented, "term").filter(f"rank <= {top_terms}")
    )


def _compute_group_totals(
    docs: DataFrame, terms: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Return source-level and language-level totals for each distinct ``(lang, source)``."""
    zero_counts = docs.select(
        or_empty("lang"), or_empty("source"), F.lit(0).cast("long").alias("count")
    )
    grouped = zero_counts.union(term_counts.select(*zero_counts.columns)).groupBy(
        "lang", "source"
    )
    source_totals = materialize(grouped.agg(F.sum("count").alias("n_uses")))
    lang_totals = (
        source_totals.selectExpr("lang", "bigint(NULL) AS lang_count")
        .union(terms.select("lang", "lang_count"))
        .groupBy("lang")
        .agg(
            F.expr("count_if(lang_count IS NULL) AS n_sources"),
            F.expr("count(lang_count) AS n_terms"),
            F.expr("coalesce(sum(lang_count), 0) AS lang_uses"),
        )
    )
    return skew_safe_join(
        source_totals, materialize(lang_totals), ["lang"], "inner", spread_by=["source"]
    )


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return df.selectExpr("lang", "source", f"'{part}' AS part", "item", "value", rank)


def _compute_pairwise_divergences(
    term_probs: DataFrame, unseen_probs: DataFrame
) -> DataFrame:
    """Compute ``(lang, source, item, value)`` from each source's observed-term and unseen-term probabilities.

    A language's terms are hash-partitioned into slices and its sources into blocks. A tile covers one slice and two
    blocks. Tasks emit only partial sums, which avoids materialising a row per source pair and term.
    """
    n_slices = f"(n_terms div {TILE_TERMS} + 1)"
    n_blocks = f"(n_sources div {TILE_SOURCES} + 1)"
    common_cols = ("lang", "source", "p", "n_sources")
    observed = term_probs.selectExpr(
        *common_cols,
        "term",
        "NULL AS n_terms",
        f"pmod(xxhash64(term), {n_slices}) AS slice",
    )
    unseen = unseen_probs.selectExpr(
        *common_cols,
        "NULL AS term",
        "n_terms",
        f"explode(sequence(0L, {n_slices} - 1)) AS slice",
    )
    tiled = (
        observed.unionByName(unseen)
        .selectExpr("*", f"pmod(xxhash64(source), {n_blocks}) AS own")
        .selectExpr("*", f"explode(sequence(0L, {n_blocks} - 1)) AS other")
        .selectExpr(
            "* EXCEPT (n_sources, other)",
            "least(own, other) AS first",
            "greatest(own, other) AS second",
        )
    )
    schema = "lang string, source string, item string, value long"
    partial_sums = map_groups(
        tiled, ["lang", "slice", "first", "second"], _compute_tile_divergences, schema
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_divergences(tile: pa.Table) -> dict:
    """Compute the tile's partial divergence sum for each source pair.

    The first slice adds a baseline that treats the whole vocabulary as unseen in both sources. Every slice then
    corrects that baseline for the terms it contains.
    """
    source_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    names = source_rows["source"].combine_chunks()
    unseen_probs = source_rows["p"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    p = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    p[pc.index_in(term_rows["source"], names).to_numpy(), terms.indices.to_numpy()] = (
        term_rows["p"].to_numpy()
    )

    key = tile.slice(0, 1).to_pylist()[0]
    n_baseline_terms = source_rows["n_terms"][0].as_py() if key["slice"] == 0 else 0
    first_block, second_block = (
        np.flatnonzero(source_rows["own"].to_numpy() == key[side])
        for side in ("first", "second")
    )
    sums = np.zeros((len(names), len(names)), np.int64)
    pair_mask = np.zeros((len(names), len(names)), bool)
    for source in first_block:
        others = (
            second_block[second_block > source]
            if key["first"] == key["second"]
            else second_block
        )
        unseen_adjustment = (
            n_baseline_terms - p.shape[1]
        ) * _triangular_discrimination(unseen_probs[source], unseen_probs[others])
        sums[source, others] = sums[others, source] = (
            _triangular_discrimination(p[source], p[others]).sum(axis=1)
            + unseen_adjustment
        )
        pair_mask[source, others] = pair_mask[others, source] = True
    source, item = np.nonzero(pair_mask)
    return {
        "lang": [key["lang"]] * len(source),
        "source": names.take(source),
        "item": names.take(item),
        "value": sums[pair_mask],
    }


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
