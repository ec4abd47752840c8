"""Substring join between text columns and a phrase list of any size.

A text can only contain a phrase where it contains the phrase's *anchor*: its least frequent n-gram across the list. A
Bloom filter of the anchors is probed at every byte offset during the scan. Only the positions that pass are kept, each
with a few bytes of context; these candidates are joined to the phrases on the anchor and then verified. Texts are
sliced as UTF-8 bytes, which finds the same substrings as slicing by character but takes constant time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.operators.skew import skew_safe_join
from dealwright.sources.files import materialize

# Each anchor uses the largest of these n-gram sizes that fits its phrase. Texts are probed once per size in use.
_GRAM_BYTES = (16, 8, 4, 2, 1)

# Maximum number of 64-bit words in the Bloom filter table. Caps the broadcast size regardless of the phrase count.
_FILTER_WORDS = 2**20
_FILTER_WORD_SQL = f"gram & {_FILTER_WORDS - 1} AS word"
_FILTER_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))" for shift in (32, 40, 48)
)


def find_phrase_matches(
    rows: DataFrame, key: Sequence[str], texts: Sequence[str], rules_df: DataFrame
) -> DataFrame:
    """Return ``(*key, rule)`` for each occurrence of a rule's ``phrase`` in the lowercased ``texts`` columns.

    Phrases must be lowercase and non-empty. The texts are scanned once and never shuffled.
    """
    anchors_df = materialize(_with_rule_anchors(rules_df))
    ngram_sizes, bytes_before, bytes_after = anchors_df.selectExpr(
        "collect_set(gram_bytes)",
        "coalesce(max(offset), 0)",
        "coalesce(max(length(needle) - offset), 0)",
    ).first()
    bloom_filter_df = (
        anchors_df.selectExpr(_FILTER_WORD_SQL, f"{_FILTER_MASK_SQL} AS mask")
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )
    text_bytes = F.explode(
        F.array(*[F.lower(text).cast("binary") for text in texts])
    ).alias("bytes")
    positions_df = (
        rows.select(F.struct(*key).alias("key"), text_bytes)
        .withColumn("gram_bytes", F.explode(F.lit(ngram_sizes).cast("array<int>")))
        .transform(_explode_ngrams, "bytes", "place")
        .selectExpr("*", _FILTER_WORD_SQL)
        .join(F.broadcast(bloom_filter_df), "word")
        .filter(f"bits & ({_FILTER_MASK_SQL}) = ({_FILTER_MASK_SQL})")
        .withColumn("lead", F.least("place", F.lit(bytes_before)))
        .selectExpr(
            "key",
            "gram",
            "lead",
            f"substring(bytes, place - lead + 1, lead + {bytes_after}) AS around",
        )
    )
    candidates_df = skew_safe_join(
        materialize(positions_df), anchors_df, ["gram"], "inner", spread_by=["key"]
    )
    verified_df = candidates_df.filter(
        "offset <= lead AND substring(around, lead - offset + 1, length(needle)) = needle"
    )
    return verified_df.select("key.*", "rule")


def _with_rule_anchors(rules_df: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its phrase as bytes (``needle``) and its anchor's hash and byte ``offset``."""
    ngram_size = F.coalesce(
        *[F.when(F.length("needle") >= size, size) for size in _GRAM_BYTES]
    )
    phrases_df = rules_df.distinct().selectExpr(
        "struct(*) AS rule", "binary(phrase) AS needle"
    )
    ngrams_df = _explode_ngrams(
        materialize(phrases_df.withColumn("gram_bytes", ngram_size)), "needle", "offset"
    )
    return (
        skew_safe_join(
            ngrams_df,
            materialize(ngrams_df.groupBy("gram").count()),
            ["gram"],
            "inner",
            spread_by=["needle"],
        )
        .groupBy("rule", "needle", "gram_bytes")
        .agg(F.expr("min(struct(count, gram, offset)) AS anchor"))
        .select("rule", "needle", "gram_bytes", "anchor.gram", "anchor.offset")
    )


def _explode_ngrams(rows: DataFrame, text: str, place: str) -> DataFrame:
    """Explode a binary column into n-grams of ``gram_bytes`` bytes, each with its offset (``place``) and hash (``gram``)."""
    positions_sql = f"explode(if(length({text}) >= gram_bytes, sequence(0, length({text}) - gram_bytes), NULL)) AS {place}"
    return rows.selectExpr("*", positions_sql).selectExpr(
        "*", f"xxhash64(substring({text}, {place} + 1, gram_bytes)) AS gram"
    )
