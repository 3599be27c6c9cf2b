"""Worked examples for the three sentiment scorers, plus a pure-Python reference implementation."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests import odd_rows
from tests.support import make_df, collect_rows
from tickmood.functions.valence import SCORERS
from tickmood.operators.lexicon import Lexicon
from tickmood.plans.silver_sql import clean_text_sql
from tickmood.schemas import LEXICON_SCHEMA, STRING, build_schema

LEXICON_BY_TOKEN = defaultdict(
    dict, {entry["token"]: entry for entry in odd_rows.LEXICON}
)


def normalise_score(total: float) -> float:
    return total / math.sqrt(total * total + 15)


def score_texts(spark, scorer: str, texts, **options) -> dict[str, float]:
    lexicon = Lexicon(
        make_df(spark, odd_rows.LEXICON, LEXICON_SCHEMA), SCORERS[scorer], **options
    )
    return dict(
        collect_rows(
            lexicon.with_score(
                make_df(spark, ({"x": text} for text in texts), build_schema(x=STRING)),
                "x",
            )
        )
    )


@pytest.mark.parametrize(
    "scorer, totals",
    [
        ("plain", {"": 0, "unknown": 0, "not good!": 1.9, "good #good. bad": 1.3}),
        (
            "rules",
            {
                "very good": 1.9 + 0.293,
                "slightly a b bad": -2.5 + 0.293 * 0.9,
                "not never good": 1.9 * 0.74**2,
                "not a b c good": 1.9,
                "good but bad but good": 0.5 * 1.9 + 1.5 * (1.9 - 2.5),
                "bad!!!!!!??": -2.5 - 4 * 0.292 - 2 * 0.18,
                "good????": 1.9 + 0.96,
                "very flat!!": 0,
            },
        ),
        (
            "full",
            {
                "never so good": 1.9 * 1.25,
                "without doubt good": 1.9,
                "without doubt": 0,
                "yeah right": -2.0,
                "not the kiss of death": -1.5 * -0.74,
                "no good": 1.9 * -0.74,
                "no": -1.27,
                "the least good": 1.9 * -0.74,
                "at least good": 1.9,
                "kind of good": 1.9 - 0.293,
                "the bomb": 3.0,
                "a bomb": -2.21,
            },
        ),
    ],
)
def test_scores_match_worked_examples(spark, scorer, totals):
    assert score_texts(spark, scorer, totals) == pytest.approx(
        {text: normalise_score(total) for text, total in totals.items()}
    )


def test_scores_are_unchanged_when_lexicon_exceeds_inline_limit(spark):
    texts = [
        "",
        "unknown",
        "very good but not bad!!",
        "good good awful",
        "never so great",
    ]
    for scorer in ("rules", "full"):
        assert score_texts(spark, scorer, texts, inline_limit=3) == score_texts(
            spark, scorer, texts
        )


def reference_phrase_units(words: list[str]) -> list[dict]:
    units = []
    while words:
        matches = (
            entry
            for entry in odd_rows.PHRASES
            if f"{' '.join(words[:8])} ".startswith(f"{entry['phrase']} ")
        )
        phrase = max(
            matches,
            key=lambda entry: len(entry["phrase"]),
            default={"phrase": words[0]},
        )
        units.append(
            LEXICON_BY_TOKEN[phrase["phrase"]]
            | {name: value for name, value in phrase.items() if value is not None}
        )
        words = words[len(phrase["phrase"].split()) :]
    return units


def reference_scores(text: str) -> tuple[float, float]:
    """Return the expected ``full`` and ``plain`` scores for a cleaned text."""
    words = [word for token in text.split() if (word := token.strip("!?.#"))]
    units, total = reference_phrase_units(words), 0.0
    phrases = [unit["phrase"] for unit in units]
    for position, (unit, next_unit) in enumerate(zip(units, [*units[1:], {}])):
        valence = unit.get("valence")
        if (
            not valence
            or unit.get("boost")
            or ("factor" in unit and next_unit.get("valence") is not None)
        ):
            continue
        for distance, prev_unit, damping in zip(
            (1, 2, 3), units[:position][::-1], (1, 0.95, 0.9)
        ):
            if prev_unit.get("valence") is None:
                valence += math.copysign(damping, valence) * (
                    prev_unit.get("boost") or 0
                )
                valence *= -0.74 if prev_unit.get("negates") else 1
            valence *= (
                prev_unit["factor"] if prev_unit.get("reach", 0) >= distance else 1
            )
        total += valence * (
            1
            if "but" not in phrases
            else 0.5 if position < phrases.index("but") else 1.5
        )
    question_marks = text.count("?")
    emphasis = 0.292 * min(text.count("!"), 4) + (
        0.96 if question_marks > 3 else 0.18 * question_marks * (question_marks > 1)
    )
    full_score = (
        normalise_score(total + math.copysign(emphasis, total))
        if abs(total) > 1e-9
        else 0.0
    )
    return full_score, normalise_score(
        sum(LEXICON_BY_TOKEN[word].get("valence") or 0 for word in words)
    )
