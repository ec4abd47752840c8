"""SimHash over short windows of word hashes, using unrolled bitwise expressions suited to Spark codegen."""

from itertools import count

from pyspark.sql import DataFrame

MAX_WINDOW = 63


def with_window_simhash(
    df: DataFrame, window_sql: str, max_size: int, extra_sql: str | None = None
) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the array ``window_sql`` and the optional value ``extra_sql``.

    Together they must always supply an odd number of longs, at most ``max_size``. The 64 vote counts are bit-sliced:
    a full adder reduces three words of equal weight to a sum of that weight and a carry of the next, for all bits at
    once. With 2**k - 1 votes, the most significant bit of the count indicates a majority. Shorter windows are padded
    with pairs of opposite votes, which cancel out.
    """
    if max_size > MAX_WINDOW:
        raise ValueError(
            f"the code for windows of over {MAX_WINDOW} words is too long for the JVM to compile"
        )
    input_columns = df.columns
    counter_bits = max_size.bit_length()
    votes = [extra_sql] if extra_sql else []
    for index in range(2**counter_bits - 1 - len(votes)):
        padding = f"{-(index % 2)}L"
        element = f"coalesce(get(_window, {index}), 0L)"
        votes.append(
            f"if(_size > {index}, {element}, {padding})"
            if index < max_size
            else padding
        )
    exprs_by_weight = [votes] + [[] for _ in range(counter_bits - 1)]
    aliases = (f"_wire_{i}" for i in count())

    df = df.selectExpr("*", f"{window_sql} AS _window").selectExpr(
        "*", "size(_window) AS _size"
    )
    while not exprs_by_weight[-1]:
        layer = [
            {next(aliases): expr for expr in exprs}
            for exprs in _full_adder_layer(exprs_by_weight)
        ]
        df = df.selectExpr(
            *input_columns,
            *[f"{expr} AS {alias}" for exprs in layer for alias, expr in exprs.items()],
        )
        exprs_by_weight = [list(exprs) for exprs in layer]
    return df.selectExpr(*input_columns, f"{exprs_by_weight[-1][0]} AS fingerprint")


def _full_adder_layer(exprs_by_weight: list[list[str]]) -> list[list[str]]:
    """Apply one layer of full adders, reducing each triple of equal-weight expressions to a sum and a carry."""
    outputs = [[] for _ in exprs_by_weight]
    for weight, exprs in enumerate(exprs_by_weight):
        remainder = len(exprs) % 3
        outputs[weight] += exprs[:remainder]
        for a, b, c in zip(
            exprs[remainder::3], exprs[remainder + 1 :: 3], exprs[remainder + 2 :: 3]
        ):
            outputs[weight].append(f"({a} ^ {b}) ^ {c}")
            outputs[weight + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
    return outputs
