"""Resample a corpus to match target token shares across several margins at once.

Weighting by source alone also shifts the language and topic distributions. Iterative proportional
fitting (raking) scales each margin's token counts to its targets in turn until convergence, giving
the mixture closest to the corpus that meets all targets. Documents are then sampled with
probability proportional to their cell's weight. The corpus is aggregated once and never shuffled.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from aislerank.llm.arrays import RaggedArray, sizes_to_offsets
from aislerank.llm.corpus import ROW_KEY, pack_rows, text_bytes, unpack_rows
from aislerank.llm.tasks import make_arrow_udf, make_struct_array
from aislerank.llm.words import split_words
from aislerank.operators.staging import stage_with_metrics

# Either explicit shares by value, or an exponent applied to the observed shares: 1 leaves them
# unchanged and 0 makes them uniform.
Target = Mapping[object, float] | float

KEYWORD_BYTES = 6
TOLERANCE = 1e-10


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling rates.

    Attributes:
        levels: for each margin, the values that have their own target, as strings. They are
            indexed from 1; null and all other values are grouped into level 0.
        cells: the level combinations with a positive token count, one per row.
        tokens: the corpus token count of each cell.
        rates: the expected number of sampled copies per document in each cell.
        miss: the maximum absolute error between an expected share and its target.
    """

    levels: dict[str, list[str]]
    cells: np.ndarray
    tokens: np.ndarray
    rates: np.ndarray
    miss: float


def text_profile(n_topics: int = 8) -> Column:
    """Derive `n_tokens` and `topic` for a corpus that lacks these columns.

    Tokens are counted as words. The topic is the hash bucket of the text's keyword, its most
    frequent long word, and is null for a text with no long words.
    """

    def compute_profile(texts: pa.Array) -> pa.Array:
        words, lengths = split_words(RaggedArray.of_bytes(texts))
        is_long = lengths >= KEYWORD_BYTES
        candidates, counts = RaggedArray(
            words.values[is_long], sizes_to_offsets(words.count(is_long))
        ).tally()
        keywords = np.zeros(len(words), np.uint64)
        has_keyword = candidates.sizes > 0
        keywords[has_keyword] = candidates.values[
            RaggedArray(counts, candidates.offsets).leaders()
        ]
        topic = pa.array((keywords % n_topics).astype(np.int32), mask=~has_keyword)
        return make_struct_array(n_tokens=words.sizes, topic=topic)

    return make_arrow_udf(compute_profile, "n_tokens long, topic int")(text_bytes())


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str = "n_tokens",
    budget: int | None = None,
    min_share: float = 0.002,
    max_iter: int = 10_000,
) -> Mixture:
    """Fit sampling rates by raking the counts in `tokens_col` to `targets`, keyed by column name.

    Null and any values not listed in a target split the remaining share. With an exponent target,
    values with less than `min_share` of the tokens are pooled with null into one level, as is usual
    for sparse categories, and that level keeps its observed share. The size of the contingency
    table is therefore bounded by the parameters, regardless of the corpus.

    The sample has `budget` tokens in expectation, upsampling documents where needed. The default is
    the largest sample that needs no upsampling. Null and negative token counts are treated as 0.
    Targets of levels with no tokens are redistributed proportionally. If targets conflict, e.g.
    when a source has only one language, the last margin is met and a warning reports the error.
    """
    values = [
        docs[margin].cast("string").alias(f"value_{n}")
        for n, margin in enumerate(targets)
    ]
    token_sum = F.sum(greatest(docs[tokens_col], lit(0))).alias("tokens")
    table, metrics = stage_with_metrics(
        docs.groupBy(*values).agg(token_sum), total=F.sum("tokens")
    )
    levels, level_cols = {}, []
    for (margin, target), column in zip(targets.items(), table.columns):
        if isinstance(target, Mapping):
            levels[margin] = [str(name) for name in target]
        else:
            totals = (
                table.dropna(subset=column)
                .groupBy(column)
                .agg(F.sum("tokens").alias("tokens"))
            )
            frequent = totals.filter(
                col("tokens") > min_share * (metrics["total"] or 0)
            )
            levels[margin] = sorted(row[column] for row in frequent.collect())
        level_cols.append(_level_index(col(column), levels[margin]))

    rows = sorted(
        table.filter("tokens > 0").groupBy(*level_cols).sum("tokens").collect()
    )
    matrix = np.array(rows, np.int64).reshape(len(rows), len(targets) + 1)
    cells = matrix[:, :-1]
    cell_tokens = matrix[:, -1].astype(float)
    if not rows:
        return Mixture(levels, cells, cell_tokens, cell_tokens, 0.0)
    shares = [
        _target_shares(target, np.bincount(level, cell_tokens, len(levels[margin]) + 1))
        for (margin, target), level in zip(targets.items(), cells.T)
    ]
    fitted, error = rake(cells, cell_tokens, shares, max_iter)
    if error > 1e-3:
        warnings.warn(
            f"the targets cannot all be met; one is missed by {error:.3f}", stacklevel=2
        )
    weights = fitted / cell_tokens
    rates = weights / (weights.max() or 1) if budget is None else weights * budget
    return Mixture(levels, cells, cell_tokens, rates, error)


def rake(
    cells: np.ndarray, tokens: np.ndarray, shares: Sequence[np.ndarray], max_iter: int
) -> tuple[np.ndarray, float]:
    """Return each cell's fitted share and the maximum residual error against the targets."""
    fitted, error = tokens / tokens.sum(), 0.0
    for _ in range(max_iter):
        previous, error = fitted, 0.0
        for level, target in zip(cells.T, shares):
            marginal = np.bincount(level, fitted, len(target))
            error = max(error, float(np.abs(marginal - target).max()))
            fitted = fitted / np.where(marginal > 0, marginal, 1)[level] * target[level]
        if np.abs(fitted - previous).max() < TOLERANCE:
            break
    return fitted, error


def with_copies(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's cell sampling `rate` and the integer number of `copies` sampled at that rate.

    Sampling uses a hash of the seed, id and text, so it is deterministic across reruns and task
    retries, and duplicate rows get the same result. Rows in cells with no tokens have rate 0.
    """
    names = [f"level_{i}" for i in range(len(mixture.levels))]
    rates = pa.table({**dict(zip(names, mixture.cells.T)), "rate": mixture.rates})
    level_cols = [
        _level_index(docs[margin], values) for margin, values in mixture.levels.items()
    ]
    packed = pack_rows(docs, *map(Column.alias, level_cols, names))
    joined = packed.join(
        broadcast(docs.sparkSession.createDataFrame(rates)), names, "left"
    )
    rate = coalesce("rate", lit(0.0))
    uniform = shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 11) / 2.0**53
    result = struct(rate.alias("rate"), floor(rate + uniform).alias("copies"))
    return unpack_rows(joined.withColumn("result", result))


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row unchanged, repeated as many times as `with_copies` samples it."""
    projected = docs.select(
        "doc_id", "text", *mixture.levels, struct("*").alias("original")
    )
    sampled = with_copies(projected, mixture, seed)
    return sampled.select(inline(array_repeat("original", col("copies").cast("int"))))


def _level_index(value: Column, names: list[str]) -> Column:
    levels = lit(names).cast("array<string>")
    return coalesce(array_position(levels, value.cast("string")), lit(0))


def _target_shares(target: Target, tokens: np.ndarray) -> np.ndarray:
    if isinstance(target, Mapping):
        explicit_shares = list(target.values())
        if min(explicit_shares, default=0) < 0 or sum(explicit_shares) > 1 + TOLERANCE:
            raise ValueError(
                f"shares must not be negative or add up to more than 1, got {target}"
            )
        shares = np.array([max(1 - sum(explicit_shares), 0), *explicit_shares])
    else:
        other_share = tokens[0] / tokens.sum()
        tempered = tokens[1:] ** target
        shares = np.array([other_share, *(1 - other_share) * tempered / tempered.sum()])
    shares = np.where((tokens > 0) & (shares > TOLERANCE), shares, 0)
    return shares / (shares.sum() or 1)
