"""Sampling without replacement, implemented as deterministic column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from leashline.llm.corpus import let, uniform

# Outcomes more than this many standard deviations, plus a margin, from the mean have probability below 1e-20.
_DEVIATIONS, _MARGIN = 10, 40


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws from `population` items, of which `successes` are successes.

    Uses the Gumbel-max trick: pick the outcome with the largest log probability plus Gumbel noise. This
    needs only the ratio of consecutive probabilities and takes about sqrt(`successes`) steps.
    """
    mean = coalesce(try_divide(successes.cast("double") * draws, population), lit(0.0))
    half_width = _DEVIATIONS * sqrt(mean) + _MARGIN
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - half_width)
    )
    upper_bound = least(successes, draws, ceil(mean + half_width))

    def make_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("level"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        score = acc["level"] - log(-log(uniform(seed, outcome)))
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        return make_state(
            acc["level"] + log(ratio),
            greatest(acc["best"], make_candidate(score, outcome)),
        )

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), lower_bound)
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "best"
    ]["outcome"]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of items per category in `draws` draws. The results sum to exactly `draws`."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            remaining_items.alias("total"),
            remaining_draws.alias("wanted"),
            sampled_counts.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sampled = sample_hypergeometric(
            acc["total"], count, acc["wanted"], xxhash64(seed, size(acc["taken"]))
        )
        return let(
            sampled,
            lambda n: make_state(
                acc["total"] - count, acc["wanted"] - n, array_append(acc["taken"], n)
            ),
        )

    initial_state = make_state(
        array_sum(counts), draws.cast("long"), array().cast("array<bigint>")
    )
    return aggregate(counts, initial_state, sample_category)["taken"]


def array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
