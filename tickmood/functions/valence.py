"""Lexicon-based sentiment scores between -1 and 1.

The three scorers share one signature: ``text`` is the cleaned text, ``words`` its tokens, and
``entries`` holds the lexicon row for each token, or null. The rules and their weights follow
Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media
Text" (ICWSM 2014). The capitalization and emoji rules are omitted because cleaning removes both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_position,
    coalesce,
    get,
    least,
    lit,
    signum,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from tickmood.functions.columns import bind
from tickmood.functions.text import count_char

Scorer = Callable[[Column, Column, Column], Column]

# Published VADER rule weights.
NORMALISATION_ALPHA = 15
DAMPING_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96

# Published VADER phrases as ``schemas.PHRASE_SCHEMA`` rows, for use when there is no custom phrase table:
# idioms, hedges, multipliers for the following words, and phrases that only neutralize their own words.
COMMON_PHRASES = (
    ("bad ass", 1.5, None, None, 0),
    ("beating heart", 3.1, None, None, 0),
    ("broken heart", -2.9, None, None, 0),
    ("bus stop", 0.0, None, None, 0),
    ("kiss of death", -1.5, None, None, 0),
    ("the bomb", 3.0, None, None, 0),
    ("the shit", 3.0, None, None, 0),
    ("to die for", 3.0, None, None, 0),
    ("yeah right", -2.0, None, None, 0),
    ("just enough", None, -0.293, None, 0),
    ("kind of", None, -0.293, None, 0),
    ("sort of", None, -0.293, None, 0),
    ("least", None, None, NEGATION_FACTOR, 1),
    ("never so", None, None, 1.25, 2),
    ("never this", None, None, 1.25, 2),
    ("no", None, None, NEGATION_FACTOR, 2),
    ("at least", None, None, None, 0),
    ("very least", None, None, None, 0),
    ("without doubt", None, None, None, 0),
)

_EPSILON = 1e-9


def plain_score(text: Column, words: Column, entries: Column) -> Column:
    """Return the normalized sum of word valences, ignoring word order and punctuation."""
    return aggregate(
        entries,
        lit(0.0),
        lambda total, entry: total + coalesce(entry["valence"], lit(0.0)),
        _normalise,
    )


def rule_score(text: Column, words: Column, entries: Column) -> Column:
    """Score a text using booster words, negation, the contrastive "but", and punctuation emphasis."""

    def adjust_valence(entries: Column, words: Column, i: Column) -> Column:
        valence = get(entries, i)["valence"]
        value = valence
        for distance, damping in DAMPING_BY_DISTANCE.items():
            value += (
                coalesce(get(entries, i - distance)["boost"], lit(0.0))
                * signum(valence)
                * damping
            )
        for distance in DAMPING_BY_DISTANCE:
            value *= _factor_if(get(entries, i - distance)["negates"], NEGATION_FACTOR)
        return value

    return _score_in_context(text, words, entries, adjust_valence)


def full_rule_score(text: Column, words: Column, entries: Column) -> Column:
    """Extend ``rule_score`` with phrases: idioms, hedges, additional negations and negation exceptions.

    Phrases are matched left to right, longest first. Each match is merged into a single token with its own
    valence, boost or factor. A preceding word that has a valence neither boosts nor negates, and the
    three preceding words are applied sequentially, nearest first.
    """

    def score_units(units: Column) -> Column:
        return _score_in_context(text, units["token"], units, _unit_valence)

    return bind(merge_phrases(words, entries), score_units)


SCORERS: Mapping[str, Scorer] = {
    "plain": plain_score,
    "rules": rule_score,
    "full": full_rule_score,
}


def merge_phrases(words: Column, entries: Column) -> Column:
    """Return matched phrases and remaining words in order. Each entry lists the ``phrases`` starting with its word."""

    def find_matches(text: Column) -> Column:
        def find_longest_match(entry: Column, i: Column) -> Column:
            matches = F.filter(
                entry["phrases"],
                lambda p: F.slice(text["words"], i + 1, p["size"]) == p["words"],
            )
            return get(matches, 0).withField("start", i)

        return array_compact(transform(text["entries"], find_longest_match))

    def drop_overlaps(matches: Column) -> Column:
        def append_if_disjoint(acc: Column, phrase: Column) -> Column:
            last = try_element_at(acc, lit(-1))
            return when(phrase["start"] < last["start"] + last["size"], acc).otherwise(
                array_append(acc, phrase)
            )

        return aggregate(matches, F.slice(matches, 1, 0), append_if_disjoint)

    def build_units(text: Column, phrases: Column) -> Column:
        def build_unit(entry: Column, i: Column, phrase: Column) -> Column:
            # A single-word phrase falls back to that word's lexicon entry for any field it leaves null.
            word_entry = when(phrase.isNull() | (phrase["size"] == 1), entry)
            fields = struct(
                coalesce(phrase["phrase"], text["words"][i]).alias("token"),
                *(
                    coalesce(phrase[name], word_entry[name]).alias(name)
                    for name in ("valence", "boost")
                ),
                (word_entry["negates"] & phrase["factor"].isNull()).alias("negates"),
                *(phrase[name].alias(name) for name in ("factor", "reach")),
            )
            return when(phrase.isNull() | (phrase["start"] == i), fields)

        def get_phrase_at(i: Column) -> Column:
            return get(
                F.filter(
                    phrases, lambda p: i.between(p["start"], p["start"] + p["size"] - 1)
                ),
                0,
            )

        units = transform(
            text["entries"],
            lambda entry, i: bind(get_phrase_at(i), lambda p: build_unit(entry, i, p)),
        )
        return array_compact(units)

    inputs = struct(words.alias("words"), entries.alias("entries"))
    return bind(
        inputs,
        lambda text: bind(
            bind(find_matches(text), drop_overlaps),
            lambda phrases: build_units(text, phrases),
        ),
    )


def _unit_valence(units: Column, tokens: Column, i: Column) -> Column:
    def apply_modifier(value: Column, distance: int) -> Column:
        preceding = get(units, i - distance)
        boost = coalesce(preceding["boost"], lit(0.0)) * DAMPING_BY_DISTANCE[distance]
        negation = _factor_if(preceding["negates"], NEGATION_FACTOR)
        is_unscored = preceding["valence"].isNull()
        value = bind(
            value,
            lambda v: when(is_unscored, (v + boost * signum(v)) * negation).otherwise(
                v
            ),
        )
        return value * coalesce(
            when(preceding["reach"] >= distance, preceding["factor"]), lit(1.0)
        )

    unit, value = get(units, i), get(units, i)["valence"]
    for distance in DAMPING_BY_DISTANCE:
        value = apply_modifier(value, distance)
    modifies_next = (
        unit["factor"].isNotNull() & get(units, i + 1)["valence"].isNotNull()
    )
    return when(unit["boost"].isNotNull() | modifies_next, 0.0).otherwise(value)


def _score_in_context(
    text: Column,
    words: Column,
    entries: Column,
    valence_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Sum ``valence_fn`` over the scored words, weighted around "but", then add emphasis and normalize."""

    def finalize_score(total: Column) -> Column:
        adjusted = when(
            F.abs(total) > _EPSILON, total + signum(total) * _punctuation_emphasis(text)
        ).otherwise(0.0)
        return bind(adjusted, _normalise)

    def compute_score(context: Column) -> Column:
        but_index = context["but"]

        def weight_valence(entry: Column, i: Column) -> Column:
            weight = (
                when(i < but_index, BEFORE_BUT)
                .when((but_index >= 0) & (i > but_index), AFTER_BUT)
                .otherwise(1.0)
            )
            value = valence_fn(context["entries"], context["words"], i)
            return when(entry["valence"] != 0, value * weight).otherwise(0.0)

        values = transform(context["entries"], weight_valence)
        return aggregate(
            values, lit(0.0), lambda total, value: total + value, finalize_score
        )

    but_index = array_position(words, "but") - 1
    return bind(
        struct(words.alias("words"), entries.alias("entries"), but_index.alias("but")),
        compute_score,
    )


def _punctuation_emphasis(text: Column) -> Column:
    exclamation_count = least(count_char(text, "!"), lit(MOST_EXCLAMATIONS))
    question_emphasis = bind(
        count_char(text, "?"),
        lambda n: when(n > 3, MANY_QUESTIONS)
        .when(n > 1, n * PER_QUESTION)
        .otherwise(0.0),
    )
    return exclamation_count * PER_EXCLAMATION + question_emphasis


def _factor_if(condition: Column, factor: float) -> Column:
    return when(condition, factor).otherwise(1.0)


def _normalise(total: Column) -> Column:
    return (total / sqrt(total * total + NORMALISATION_ALPHA)).cast("float")
