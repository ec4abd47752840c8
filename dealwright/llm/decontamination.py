"""Finding benchmark items inside documents by the SimHash of item-sized windows. Built-in functions only.

Items are put into size classes. For each class, documents are fingerprinted in windows of that size, a quarter of
a window apart, and items at every offset; so a copy of an item always contains a document window that is also one
of the item's. Fingerprints are cut into four blocks. Two that differ in at most ``radius`` bits differ in at most a
quarter as many in some block, and the index lists every block value that near.

The radius absorbs edits that are scattered over an item: at a similarity of 0.8 they change one word in 25 at most,
which flips under six bits on average. One edited phrase can flip any number. So an item is also indexed in a second
class, of about half its size: the largest that must fit into what such an edit leaves intact. Candidates are then
verified on their words.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.llm.expressions import document_key, matches
from dealwright.llm.window_simhash import with_window_simhash
from dealwright.operators.evaluation import with_computed
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize

HAMMING_RADIUS = 7
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Index rows are of fixed width, so this bounds a broadcast at some 200 MB. A larger index is joined by a shuffle.
MAX_BROADCAST_ENTRIES = 3_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Words of up to so many characters vote together with the next. They are the commonest, and alone they would pull the
# fingerprints of unrelated windows together.
_SHORT_WORD_LENGTH = 3

_WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
_N_BLOCKS = 4
_BLOCK_BITS = 64 // _N_BLOCKS

# In a shorter window one changed word already flips more bits than the radius, so in an item's second class such
# windows are indexed by their exact blocks only.
_MIN_FUZZY_WINDOW_SIZE = 23

# A passage has an eighth more words than its item at each end, to allow for inserted ones.
_PASSAGE_WORDS = "(n_words + 2 * int(n_words / 8))"
_CANDIDATE_COLUMNS = ("key", "item", "first_word", "n_words")


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``(doc_id, contaminated, n_items, best_item, similarity)`` for every row of ``(doc_id, text)``.

    ``best_item`` is the most similar item, the smallest on a tie; a clean document has none and a similarity of 0.
    Null ids, repeated ids and repeated rows each keep their row and are judged by their own text. The options are
    those of ``benchmark_passages``.
    """
    verdicts = (
        find_benchmark_passages(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.expr("min_by(item_id, struct(-similarity, item_id)) AS best_item"),
            F.max("similarity").alias("similarity"),
        )
    )
    judged = (
        docs.select(document_key().alias("key"))
        .join(verdicts, "key", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return judged.selectExpr(
        "key.doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "best_item",
        "similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows, with all their columns, in which ``benchmark_passages`` finds nothing."""
    contaminated = materialize(
        find_benchmark_passages(docs, benchmark, **options).select("key").distinct()
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed.join(contaminated, "key", "left_anti").select("row.*")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``(key, item_id, first_word, n_words, similarity)``: the best place of each item in each document.

    ``benchmark`` has ``(item_id, text)``, and ``key`` is the ``document_key``. Words are runs of letters and digits
    in lower case, counted from 0. ``similarity`` is the share of the item's distinct shingles that the passage
    holds, each weighted by its inverse frequency among the items, so that wording common to many counts little.

    A passage is any run of words up to a quarter longer than the item. One that reaches ``min_similarity`` with at
    most two unbroken stretches of the item is always found, and one with more edits if a window stays within
    ``radius``, as nearly all do. A ``min_similarity`` of 0 asks for no shared wording, and lists what has an item-sized
    window within ``radius``. Null and wordless texts match nothing, on either side, and so do empty tables. An item
    shorter than a shingle is one shingle. Repeated rows count once.

    The corpus is fingerprinted once, whatever the benchmark's size, in time and memory linear in each text. Only the
    documents with a candidate are split into words again.
    """
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    shingles = materialize(_weighted_shingles(items, shingle_words))
    sized = items.join(
        _compute_min_intact_words(shingles, shingle_words, min_similarity), "item"
    )
    places = _select_best_candidates(
        _match_windows(docs, materialize(_item_windows(sized, radius)), radius)
    )
    candidates = materialize(_with_context_words(materialize(places), docs))

    verified = _score_candidates(candidates, shingles, shingle_words).filter(
        F.col("similarity") >= min_similarity
    )
    named = skew_safe_join(
        materialize(verified),
        items.select("item", "item_id"),
        ["item"],
        "inner",
        spread_by=["key"],
    )
    # Neighbouring candidates share their best passage. The fit tells which place is the true one.
    best = named.groupBy("key", "item_id").agg(
        F.max("similarity").alias("similarity"),
        F.expr(
            "min_by(struct(first_word, n_words), struct(-similarity, -fit, first_word, n_words)) AS place"
        ),
    )
    return best.select("key", "item_id", "place.*", "similarity")


def _words() -> Column:
    return matches(F.lower("text"), _WORD_PATTERN)


def _with_hashes(rows: DataFrame) -> DataFrame:
    follower = f"if(length(word) <= {_SHORT_WORD_LENGTH}, get(words, place + 1), NULL)"
    return rows.withColumn(
        "hashes",
        F.expr(f"transform(words, (word, place) -> xxhash64(word, {follower}))"),
    )


def _stride(size: int) -> int:
    return max(1, (size + 1) // 4)


def _fingerprint_windows(rows: DataFrame, stride: str, longest: int) -> DataFrame:
    """One row with its fingerprint for each window of ``size`` words that starts at a multiple of ``stride``."""
    starts = f"explode(if(size(hashes) >= size, sequence(0, size(hashes) - size, {stride}), NULL)) AS start"
    # The last word always votes alone, so that nothing outside a window counts.
    last = "xxhash64(get(words, start + size - 1))"
    return with_window_simhash(
        rows.selectExpr("*", starts),
        "slice(hashes, start + 1, size - 1)",
        longest,
        last,
    )


def _compute_min_intact_words(
    shingles: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Per item, the ``intact`` words that the longer of two stretches has at least, if they reach the similarity."""
    heavier = "sum(share) OVER (PARTITION BY item ORDER BY share DESC, offset) - share AS heavier"
    # The margins keep rounding from asking for more than is certain.
    needed = f"count_if(heavier < {min_similarity - 1e-9})"
    has_repeats = f"count(*) <= n_words - {shingle_words}"
    can_break = f"{has_repeats} OR {shingle_words - 1} * min(share) <= {1 - min_similarity + 1e-9}"
    intact = (
        f"ceil({needed} / if({can_break}, 2, 1)) + {shingle_words - 1}"
        if min_similarity > 0
        else "n_words"
    )
    of_items = shingles.selectExpr("*", heavier).groupBy("item", "n_words")
    return of_items.agg(F.expr(f"least(max(n_words), {intact}) AS intact")).drop(
        "n_words"
    )


def _item_windows(items: DataFrame, radius: int) -> DataFrame:
    """The fingerprints of each item's windows in its two classes, with the ``radius`` that each is indexed to."""

    def size_class(n_words: Column) -> Column:
        """The largest size that a stride cannot step over."""
        return F.greatest(
            *[
                F.when(n_words >= size + _stride(size) - 1, size)
                for size in _WINDOW_SIZES
            ]
        )

    own = size_class(F.size("hashes"))
    second = size_class(F.col("intact"))
    sized = _with_hashes(items).withColumn(
        "size", F.explode(F.array_distinct(F.array(own, second)))
    )
    is_tolerant = F.col("size") >= F.least(own, F.lit(_MIN_FUZZY_WINDOW_SIZE))
    sized = sized.withColumn(
        "radius", F.when(is_tolerant, radius).otherwise(min(radius, _N_BLOCKS - 1))
    )
    return _fingerprint_windows(sized, "1", _WINDOW_SIZES[-1]).selectExpr(
        "item",
        "size",
        "radius",
        "size(hashes) AS n_words",
        "start AS offset",
        "fingerprint",
    )


def _block_keys() -> Column:
    """For each block of the fingerprint its value, tagged with the block's number and the window size."""
    keys = [
        f"shiftleft(size * {_N_BLOCKS}L + {block}, {_BLOCK_BITS})"
        f" | (shiftright(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block in range(_N_BLOCKS)
    ]
    return F.expr(f"array({', '.join(keys)})")


def _match_windows(docs: DataFrame, item_windows: DataFrame, radius: int) -> DataFrame:
    """Where an item would start in a document, for each block by which two of their windows meet within the radius."""
    flips = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // _N_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_bits)
    ]
    index = (
        item_windows.withColumn("flips", F.explode(F.lit(flips)))
        .filter(f"bit_count(flips) <= radius div {_N_BLOCKS}")
        .withColumn("block", F.explode(_block_keys()))
        .selectExpr(
            "block ^ flips AS block",
            "fingerprint AS own",
            "radius",
            "item",
            "offset",
            "n_words",
            "size",
        )
    )
    entries_of_size = dict(index.groupBy("size").count().collect())
    probes = _document_probes(docs, sorted(entries_of_size) or [_WINDOW_SIZES[0]])
    if sum(entries_of_size.values()) <= MAX_BROADCAST_ENTRIES:
        met = probes.join(F.broadcast(index.drop("size")), "block")
    else:
        # However large the index, it has no more distinct blocks than there are sizes, blocks and block values.
        in_use = F.broadcast(index.select("block").distinct())
        met = probes.join(in_use, "block", "left_semi").join(
            index.drop("size").hint("merge"), "block"
        )
    near = met.withColumn("distance", F.expr("bit_count(fingerprint ^ own)")).filter(
        "distance <= radius"
    )
    return near.selectExpr(
        "key", "item", "start - offset AS first_word", "n_words", "distance"
    )


def _document_probes(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """A row per block of every window. Generated code hands the word arrays on without copies."""
    classes = ", ".join(
        f"named_struct('size', {size}, 'stride', {_stride(size)})" for size in sizes
    )
    texts = repartition_small_input(docs.select(document_key().alias("key"), "text"))
    hashed = _with_hashes(texts.select("key", _words().alias("words")))
    windows = _fingerprint_windows(
        hashed.selectExpr("*", f"inline(array({classes}))"), "stride", sizes[-1]
    )
    return windows.select(
        "key", "start", "fingerprint", F.explode(_block_keys()).alias("block")
    )


def _select_best_candidates(near: DataFrame) -> DataFrame:
    """Of the places within a quarter of an item, which share their passages, that with the nearest and most windows."""
    return (
        near.groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            F.expr(
                "struct(min(distance), -count_if(distance = 0), -count(*), first_word) AS doubt"
            )
        )
        .groupBy(
            "key",
            "item",
            "n_words",
            F.expr("greatest(first_word, 0) div greatest(n_words div 4, 1)"),
        )
        .agg(F.expr("greatest(min_by(first_word, doubt), 0) AS first_word"))
        .select(*_CANDIDATE_COLUMNS)
    )


def _with_context_words(places: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the words of all passages that overlap the item at its place."""
    of_documents = places.groupBy("key").agg(
        F.collect_list(F.struct(*_CANDIDATE_COLUMNS[1:])).alias("places")
    )
    texts = docs.select(document_key().alias("key"), "text").join(
        places.select("key"), "key", "left_semi"
    )
    surroundings = f"slice(words, greatest(first_word - {_PASSAGE_WORDS}, 0) + 1, n_words + 2 * {_PASSAGE_WORDS})"
    return (
        with_computed(
            texts.dropDuplicates(["key"]).join(of_documents, "key"), "words", _words()
        )
        .selectExpr("key", "words", "inline(places)")
        .selectExpr(*_CANDIDATE_COLUMNS, f"{surroundings} AS surroundings")
    )


def _shingles(words: Column, shingle_words: int) -> Column:
    """The shingles of a word array in their order, no longer than the item's ``n_words``."""
    width = F.least(F.col("n_words"), F.lit(shingle_words))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, width))
    )


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Each item's distinct shingles, with their first ``offset`` and their ``share`` of it by IDF among all items."""
    shingles = (
        items.withColumn("n_words", F.size("words"))
        .select(
            "item",
            "n_words",
            F.posexplode(_shingles(F.col("words"), shingle_words)).alias(
                "offset", "shingle"
            ),
        )
        .groupBy("item", "n_words", "shingle")
        .agg(F.min("offset").alias("offset"))
    )
    idf = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    weighted = skew_safe_join(shingles, idf, ["shingle"], "inner", spread_by=["item"])
    return weighted.selectExpr(
        *shingles.columns, "weight / sum(weight) OVER (PARTITION BY item) AS share"
    )


def _score_candidates(
    candidates: DataFrame, shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Per candidate, the ``similarity`` of the best passage around it, and the ``fit`` of just the item's place.

    A passage slides over the surroundings. It gains a shingle's share when the shingle enters and loses it when it
    leaves; a repeat enters only once the one before it has left. So one running sum scores all passages.
    """
    candidate = ", ".join(_CANDIDATE_COLUMNS)
    width = f"least(n_words, {shingle_words})"
    around = F.posexplode(_shingles(F.col("surroundings"), shingle_words)).alias(
        "number", "shingle"
    )
    held = (
        skew_safe_join(
            candidates.select(*_CANDIDATE_COLUMNS, around),
            shingles.drop("n_words"),
            ["item", "shingle"],
            "left",
            spread_by=["key", "first_word"],
        )
        # A candidate that shares nothing keeps one row, for its similarity of 0.
        .filter("share IS NOT NULL OR number = 0")
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            "offset",
            "share",
            f"number - least(first_word, {_PASSAGE_WORDS}) AS place",
        )
        .fillna(0, ["share"])
        .repartition(*_CANDIDATE_COLUMNS)
        .selectExpr(
            "*",
            f"lag(place) OVER (PARTITION BY {candidate}, offset ORDER BY place) AS previous",
        )
    )
    enters = f"greatest(place + {width} - {_PASSAGE_WORDS}, previous + 1)"
    fits = f"place BETWEEN 0 AND n_words - {width} AND coalesce(previous, -1) < 0"
    changes = held.selectExpr(
        *_CANDIDATE_COLUMNS,
        f"inline(array(struct({enters} AS start, share AS change, if({fits}, share, 0D) AS fit),"
        " struct(place + 1 AS start, -share AS change, 0D AS fit)))",
    )
    passages = changes.selectExpr(
        "*", f"sum(change) OVER (PARTITION BY {candidate} ORDER BY start) AS similarity"
    )
    # Rounding keeps a share that is exactly on the threshold from falling below it through the order of the sum.
    return passages.groupBy(*_CANDIDATE_COLUMNS).agg(
        F.expr("round(max(similarity), 12) AS similarity"),
        F.expr("round(sum(fit), 12) AS fit"),
    )
