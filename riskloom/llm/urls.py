"""Rule-based URL filtering, falling back to character models trained on the rule-labelled URLs.

One variable-order Markov model is fitted to the allowed URLs and one to the blocked URLs, over
UTF-8 bytes and with Witten-Bell smoothing. A URL's per-character log-likelihood ratio is converted
to a probability by Platt scaling, which is fitted on held-out URLs.

N-grams are never pruned to save memory. Small models are shipped to the executors; large models
are joined to the URLs.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.newton import NewtonSearch, compute_loss_sums
from riskloom.functions.sql import aggregate, array, text
from riskloom.functions.trees import sigmoid
from riskloom.llm.frames import (
    annotate,
    ascii_lower,
    chunks,
    merge_partial_counts,
    join_aggregate,
    checkpoint_to_parquet,
    sanitize_text,
)
from riskloom.llm.ragged import Ragged, sizes_to_offsets
from riskloom.runtime import materialize

ALLOW, BLOCK = "allow", "block"

MAX_CONTEXT_LENGTH = 5
# Contexts with a lower count are dropped, and the model backs off to the next shorter context.
MIN_CONTEXT_COUNT = 4
# Models of up to this many n-grams are held in memory. Larger ones stay in a distributed table.
MAX_NGRAMS_IN_MEMORY = 500_000

# One in this many labelled URLs is held out for calibration.
CALIBRATION_FOLDS = 5

# Start and end sentinels. These bytes never occur in valid UTF-8.
_BEFORE, _END = 0xFF, 0xFE
# N-gram key layout, from the least significant bits: byte, context, context length, class.
_ORDER_SHIFT, _CLASS_SHIFT = 56, 60


class Rule(NamedTuple):
    """A verdict for the URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _ngram_keys(urls: pa.Array) -> Iterator[Ragged]:
    """Yield the n-gram keys of each URL's bytes and end sentinel, per context length from 0."""
    data, offsets = Ragged.of_bytes(pc.ascii_lower(urls))
    keys = context_bytes = np.insert(data, offsets[1:], _END).astype(np.int64)
    offsets = sizes_to_offsets(np.diff(offsets) + 1)
    for order in range(MAX_CONTEXT_LENGTH + 1):
        yield Ragged(keys | order << _ORDER_SHIFT, offsets)
        context_bytes = np.roll(context_bytes, 1)
        context_bytes[offsets[:-1]] = _BEFORE
        keys = keys | context_bytes << 8 * (order + 1)


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the value for each query in the sorted ``keys``, or 0 if it is missing."""
    indices = np.searchsorted(keys, queries)
    return np.where(
        keys.take(indices, mode="clip") == queries, values.take(indices, mode="clip"), 0
    )


class UrlModel(NamedTuple):
    """Discounted n-gram probabilities, their sums per context, and calibration parameters."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    claimed: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def log_likelihoods(self, urls: pa.Array, is_blocked: bool) -> np.ndarray:
        """Return the mean log probability of each URL's bytes and end sentinel for one class."""
        probability = 1 / 256
        for ngrams in _ngram_keys(urls):
            keys = ngrams.values | is_blocked << _CLASS_SHIFT
            backoff = 1 - _lookup_or_zero(self.contexts, self.claimed, keys >> 8)
            probability = (
                _lookup_or_zero(self.grams, self.shares, keys) + backoff * probability
            )
        return ngrams.sums(np.log(probability)) / ngrams.sizes


class StoredUrlModel(NamedTuple):
    """A :class:`UrlModel` stored as ``(gram, share)`` and ``(context, claimed)`` DataFrames."""

    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    offset: float = 0.0

    def _step_ratios(self, steps: DataFrame) -> DataFrame:
        """Compute the ``log_ratio`` of each ``step``, the highest-order n-gram key of a byte."""
        keys = array(
            f"(step & {256 ** (order + 1) - 1}L) | {label << _CLASS_SHIFT | order << _ORDER_SHIFT}L"
            for label in (0, 1)
            for order in range(MAX_CONTEXT_LENGTH + 1)
        )
        with_ngrams = steps.selectExpr("step", f"explode({keys}) AS gram").join(
            self.grams, "gram", "left"
        )
        with_contexts = with_ngrams.selectExpr("*", "gram >> 8 AS context").join(
            self.contexts, "context", "left"
        )
        by_class = aggregate(
            with_contexts.fillna(0, ["share", "claimed"]),
            ["step", f"gram >> {_CLASS_SHIFT} AS kind"],
            """ln(aggregate(sort_array(collect_list(struct(gram, share, claimed))), 1D / 256,
                (p, g) -> g.share + (1 - g.claimed) * p)) AS log_p""",
        )
        return aggregate(by_class, ["step"], "sum((2 * kind - 1) * log_p) AS log_ratio")

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Compute the per-character ``log_ratio`` (blocked / allowed) of each distinct ``url``."""

        def extract_longest_ngrams(
            url_chunks: Iterator[pa.Array],
        ) -> Iterator[list[pa.Array]]:
            return ([list(_ngram_keys(chunk))[-1].to_lists()] for chunk in url_chunks)

        indexed_urls = checkpoint_to_parquet(
            urls.distinct().withColumn("id", F.monotonically_increasing_id())
        )
        with_steps = annotate(
            indexed_urls, F.col("url"), extract_longest_ngrams, "steps array<long>"
        )
        steps = checkpoint_to_parquet(
            with_steps.selectExpr("id", "explode(steps) AS step")
        )
        scored = join_aggregate(
            steps, self._step_ratios(steps.select("step").distinct()), "step"
        )
        means = aggregate(scored, ["id"], "avg(log_ratio) AS log_ratio")
        return indexed_urls.join(means, "id").select("url", "log_ratio")


AnyUrlModel = UrlModel | StoredUrlModel


def match_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host follows the first ``://`` and is ASCII-lowercased; without that separator, host and
    path are empty. Block rules take precedence on ties. If no rule matches, ``rule`` and
    ``verdict`` are null.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'.")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    )
    rules_sql = array(
        f"struct({text(v)}, {text(h.lower())}, {text(p)})" for v, h, p in sorted_rules
    )
    rules_sql = f"CAST({rules_sql} AS array<struct<verdict: string, host: string, path: string>>)"
    is_match = (
        "endswith(concat('.', host), concat('.', r.host)) AND startswith(path, r.path)"
    )
    best = F.expr(f"get(filter({rules_sql}, r -> {is_match}), 0)")
    host, path = (
        F.regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    return parsed.withColumns(
        {"rule": F.concat(best.host, best.path), "verdict": best.verdict}
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "url", budget=1 << 19):
        class_bits = np.array(chunk["is_blocked"]).astype(np.int64) << _CLASS_SHIFT
        for ngrams in _ngram_keys(chunk["url"]):
            counts = np.unique(
                ngrams.values | np.repeat(class_bits, ngrams.sizes), return_counts=True
            )
            yield pa.record_batch(list(counts), ["gram", "n"])


def _fit_markov_models(examples: DataFrame) -> AnyUrlModel | None:
    partial_counts = examples.mapInArrow(
        lambda batches: merge_partial_counts(_count_ngrams(batches), ["gram"]),
        "gram long, n long",
    )
    # Each window partition has at most one row per byte value.
    context_window = "OVER (PARTITION BY gram >> 8)"
    counts = aggregate(partial_counts, ["gram"], "sum(n) AS n").selectExpr(
        "*",
        f"sum(n) {context_window} AS seen",
        f"count(*) {context_window} AS followers",
    )
    filtered_counts = counts.where(f"seen >= {MIN_CONTEXT_COUNT}")
    table = checkpoint_to_parquet(
        filtered_counts.selectExpr("gram", "n / (seen + followers) AS share")
    )
    sizes = aggregate(
        table, [f"gram >> {_CLASS_SHIFT} AS kind"], "count(*) AS n"
    ).collect()
    if len(sizes) < 2:
        return None
    if sum(size.n for size in sizes) > MAX_NGRAMS_IN_MEMORY:
        context_mass = aggregate(
            table, ["gram >> 8 AS context"], "sum(share) AS claimed"
        )
        return StoredUrlModel(table, checkpoint_to_parquet(context_mass))
    ngrams, probs = (
        column.to_numpy() for column in table.toArrow().sort_by("gram").columns
    )
    contexts, starts = np.unique(ngrams >> 8, return_index=True)
    return UrlModel(ngrams, probs, contexts, np.add.reduceat(probs, starts))


def score_urls(pages: DataFrame, model: AnyUrlModel, url: str = "url") -> DataFrame:
    """Add the per-character ``log_ratio`` (blocked / allowed) and ``block_probability``."""
    if isinstance(model, StoredUrlModel):
        join_key = "_" * (1 + max(map(len, pages.columns)))
        ratios = model.log_ratios(pages.select(sanitize_text(url).alias("url")))
        keyed = pages.withColumn(join_key, sanitize_text(url)).drop("log_ratio")
        scored = join_aggregate(
            keyed, ratios.toDF(join_key, "log_ratio"), join_key, "left"
        ).drop(join_key)
        margin = F.col("log_ratio") * float(model.slope) + float(model.offset)
        return scored.withColumn("block_probability", 1 / (1 + F.exp(-margin)))

    def score(urls: Iterator[pa.Array]) -> Iterator[tuple]:
        for chunk in urls:
            ratio = model.log_likelihoods(chunk, True) - model.log_likelihoods(
                chunk, False
            )
            yield ratio, sigmoid(model.slope * ratio + model.offset)

    return annotate(
        pages, sanitize_text(url), score, "log_ratio double, block_probability double"
    )


def _calibrate(examples: DataFrame, model: AnyUrlModel) -> AnyUrlModel:
    """Fit Platt scaling on a histogram of log ratios. Their bounded range limits the bin count."""
    bins = ["round(log_ratio, 3) AS ratio", "int(is_blocked) AS label"]
    histogram = aggregate(score_urls(examples, model), bins, "count(*) AS n").toArrow()
    ratio, label, n = (
        column.to_numpy() for column in histogram.sort_by("ratio").columns
    )
    n_allowed, n_blocked = np.bincount(label, n, minlength=2)
    if not (n_allowed and n_blocked):
        return model
    target = np.where(label, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2))
    search = NewtonSearch.start(1, c=100.0)
    while not search.converged:
        search = search.advanced(
            compute_loss_sums(ratio[None], target, n, search.point)
        )
    return model._replace(slope=search.point[0], offset=search.point[1])


def fit_url_model(examples: DataFrame) -> AnyUrlModel | None:
    """Fit a model on ``url`` and ``is_blocked``, or return None if either class lacks data.

    Duplicate URLs are always assigned to the same side of the calibration split. If the holdout
    set is missing a class, the uncalibrated log ratio is used as the log odds.
    """
    labelled = examples.where("is_blocked IS NOT NULL")
    examples = materialize(
        labelled.select(sanitize_text("url").alias("url"), "is_blocked")
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    model = _fit_markov_models(examples.where(~is_holdout))
    return model and _calibrate(examples.where(is_holdout), model)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5, url: str = "url"
) -> DataFrame:
    """Add the columns of :func:`match_rules` and :func:`score_urls`, with a verdict for every row.

    A URL that matches no rule is blocked if its probability is at least ``threshold``. If no model
    can be trained from the rule matches, unmatched URLs are allowed and all scores are null. Null
    URLs are treated as empty, and long URLs are not truncated. Rows are not deduplicated for
    training or scoring. Existing columns with the same names are replaced.
    """
    with_rules = match_rules(pages, rules, url)
    is_blocked = (F.col("verdict") == BLOCK).alias("is_blocked")
    if model := fit_url_model(with_rules.select(F.col(url).alias("url"), is_blocked)):
        scored = score_urls(with_rules, model, url)
    else:
        null_score = F.lit(None).cast("double")
        scored = with_rules.withColumns(
            {"log_ratio": null_score, "block_probability": null_score}
        )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
