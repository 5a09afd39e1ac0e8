"""A pattern grammar for scoring abusive clauses, composed from five small weighted transducers.

A clause is represented as a sequence of word roles. A standalone insult is the unit of weight. Insults and threats
add weight, targeting a person adds more, negation cancels it, and reported speech heavily discounts it.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

from shelfstream.llm.transducers import Arc, Transducer


class Symbol(NamedTuple):
    """A word's role and its accumulated weight."""

    role: str
    worth: float = 0.0


# English words by role. Tokens split on apostrophes, so "you're" is "you" and "re", and "isn't" is "isn" and "t".
ROLES = {
    "addressee": "you u",
    "third party": "he she they him her them",
    "reflexive": "yourself yourselves",
    "possessive": "your yours ur his their",
    "speaker": "i we me us",
    "belief": "think believe suppose mean say saying",
    "intent": "will ll shall gonna going want wanna should must deserve deserves hope go",
    "harm": "kill murder hurt beat stab shoot strangle choke punch destroy burn hang die",
    "negation": "not no never t nor neither hardly nobody cannot",
    "report": "said says wrote writes told called calls shouted yelled claimed posted quoted reported",
    "intensifier": "so such very really total totally complete completely utter utterly absolute absolutely damn",
    "link": "a an the of to and all just am is are was were be m s re isn aren wasn weren do don won would ever piece"
    " who which that",
    "contrast": "but yet however",
}

# Seed lexicon of English insults, keyed by weight. The milder terms also have non-abusive uses.
SEED_INSULTS = {
    1.0: "idiot idiots moron morons imbecile cretin scumbag scum loser losers bastard asshole dimwit halfwit",
    0.5: "stupid dumb pathetic worthless useless disgusting ugly trash garbage filth clown fool jerk freak vermin",
}

INSULT_WEIGHTS = (0.25, 0.5, 0.75, 1.0)
PLAIN = Symbol("plain")
ALPHABET = (
    PLAIN,
    *map(Symbol, ROLES),
    *(Symbol("insult", weight) for weight in INSULT_WEIGHTS),
)

# A clause must contain one of these roles to get a nonzero score.
CUE_ROLES = ("insult", "harm")

INTENSIFIER_BONUS = 0.25
THREAT_WEIGHT = 0.25
TARGETED_WEIGHT = 2.0
# Multiplier for an insult that targets someone indirectly, across an unknown word or through a possessive.
INDIRECT_TARGET_FACTOR = 2
REPORTED_SPEECH_FACTOR = 0.125

# Roles that do not interrupt a pattern match.
_PASS_THROUGH_ROLES = ("link", "negation", "intent")
_PERSON_ROLES = ("addressee", "third party", "reflexive")
# Target roles that mark a harm verb as imperative, at the start of a clause and later in it.
_IMPERATIVE_TARGETS = {"opening": _PERSON_ROLES, "idle": ("reflexive",)}


def _make_reweighting_arc(
    state: object, role: str, symbol: Symbol, weight: float
) -> Arc:
    """Build an arc that sets the symbol's weight to `weight`. The arc's own weight is the difference."""
    return Arc(state, Symbol(role, weight), weight - symbol.worth)


def _insult_arcs(intensified: bool, symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that score insults ("idiot"), with a small bonus after an intensifier ("such a total idiot")."""
    if symbol.role == "insult":
        weight = symbol.worth + INTENSIFIER_BONUS * intensified
        yield Arc(False, Symbol("insult", weight), weight)
    elif symbol.role == "intensifier":
        yield Arc(True, Symbol("link"))
    else:
        yield Arc(intensified and symbol.role == "link", symbol)


def _threat_arcs(state: tuple[str, bool | None], symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that score harm verbs as threats when they follow an intent word or are imperative.

    Examples are "will hurt" and "hope you die" (intent), or "kill them" and "please kill yourself" (imperative). Other
    harm verbs are treated as plain words. Without an intent word, only the next token shows whether the verb is
    imperative, so both parses are explored.
    """
    mood, is_imperative = state
    if is_imperative is not None:
        if is_imperative != (symbol.role in _IMPERATIVE_TARGETS[mood]):
            return
        mood = "idle"
    if symbol.role == "harm" and mood == "intended":
        yield _make_reweighting_arc(("idle", None), "threat", symbol, THREAT_WEIGHT)
    elif symbol.role == "harm":
        yield from [
            _make_reweighting_arc((mood, True), "threat", symbol, THREAT_WEIGHT),
            Arc((mood, False), PLAIN),
        ]
    elif symbol.role == "intent" or (
        mood == "intended" and symbol.role in (*_PASS_THROUGH_ROLES, *_PERSON_ROLES)
    ):
        yield Arc(("intended", None), symbol)
    else:
        yield Arc(
            (mood if symbol.role in _PASS_THROUGH_ROLES else "idle", None), symbol
        )


def _target_arcs(state: str, symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that add weight to insults and threats that target a person.

    Direct targeting ("you are an idiot", "they should die", "will hurt you") scores higher than indirect targeting
    ("you big idiot", "your dumb plan").
    """
    if symbol.role in ("insult", "threat"):
        if state == "addressed":
            yield _make_reweighting_arc(
                "idle", f"aimed {symbol.role}", symbol, symbol.worth + TARGETED_WEIGHT
            )
        elif state == "near" and symbol.role == "insult":
            yield _make_reweighting_arc(
                "idle", "aimed insult", symbol, symbol.worth * INDIRECT_TARGET_FACTOR
            )
        else:
            yield Arc(symbol.role, symbol)
    elif symbol.role in _PERSON_ROLES:
        yield (
            _make_reweighting_arc("addressed", "aimed threat", symbol, TARGETED_WEIGHT)
            if state == "threat"
            else Arc("addressed", symbol)
        )
    elif symbol.role == "possessive" or (
        symbol.role == "plain" and state == "addressed"
    ):
        yield Arc("near", symbol)
    else:
        yield Arc(
            state if symbol.role in _PASS_THROUGH_ROLES and state != "near" else "idle",
            symbol,
        )


def _negation_arcs(state: str, symbol: Symbol) -> Iterator[Arc]:
    """Yield arcs that cancel the weight of negated insults and threats ("not an idiot", "will never hurt you").

    The negation scope ends at the first word that is not part of a pattern. After a belief verb it also extends past
    the next subject, as in "I don't think you are an idiot".
    """
    if symbol.role == "negation":
        yield Arc("negated", symbol)
    elif state != "idle" and symbol.worth:
        yield _make_reweighting_arc(
            "negated" if symbol.role == "threat" else "idle", "negated", symbol, 0.0
        )
    elif state != "idle" and symbol.role == "belief":
        yield Arc("doubted", symbol)
    elif state == "doubted" and symbol.role in _PERSON_ROLES:
        yield Arc("negated", symbol)
    else:
        yield Arc(state if symbol.role in _PASS_THROUGH_ROLES else "idle", symbol)


# Accepting states for a segment: its reporting verb, if any, has been matched to the reported speech.
_RESOLVED_STATES = ("open", "own", "quoting", "quoted")


def _reported_speech_arcs(state: tuple[str, bool], symbol: Symbol) -> Iterator[Arc]:
    """As in "she said you are an idiot", "you idiot, he shouted". Only a third party or a name can be reported.

    A verb reports what follows it or, if nothing does, what came before. So each stretch is read both ways, and the
    wrong reading finds no way to the end. A contrast starts a new stretch.
    """
    voice, after_third_party = state
    if symbol.role == "contrast":
        yield from [Arc(("open", False), symbol)] if voice in _RESOLVED_STATES else []
        return
    is_reporting_verb = symbol.role == "report" and after_third_party
    is_filler = symbol.role in ("plain", "link")
    is_third_party = (
        after_third_party
        if symbol.role in _PASS_THROUGH_ROLES
        else symbol.role in ("third party", "plain")
    )
    for candidate_voice in ("own", "awaiting") if voice == "open" else (voice,):
        next_voice = {
            "own": "introducing" if is_reporting_verb else "own",
            "introducing": "introducing" if is_filler else "quoting",
            "quoting": "quoting",
            "awaiting": "quoted" if is_reporting_verb else "awaiting",
            "quoted": "quoted" if is_filler else None,
        }[candidate_voice]
        if candidate_voice == "own":
            yield Arc((next_voice, is_third_party), symbol)
        elif next_voice is not None:
            role = "reported" if symbol.worth else symbol.role
            weight = symbol.worth * REPORTED_SPEECH_FACTOR
            yield _make_reweighting_arc(
                (next_voice, is_third_party and next_voice == "awaiting"),
                role,
                symbol,
                weight,
            )


def stages() -> list[Transducer]:
    """Build the five transducers, using each stage's output symbols as the next stage's input alphabet."""
    transducers = [Transducer.build(ALPHABET, False, _insult_arcs)]
    for stage in (
        (("opening", None), _threat_arcs, lambda state: not state[1]),
        ("idle", _target_arcs),
        ("idle", _negation_arcs),
        (
            ("open", False),
            _reported_speech_arcs,
            lambda state: state[0] in _RESOLVED_STATES,
        ),
    ):
        transducers.append(Transducer.build(transducers[-1].outputs, *stage))
    return transducers


@cache
def grammar() -> Transducer:
    composed, *remaining_stages = stages()
    for stage in remaining_stages:
        composed = composed.compose(stage)
    return composed
