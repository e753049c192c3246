"""Pattern grammar for toxic clauses, composed from five weighted transducers over word classes.

Each path selects one insult or threat in a clause and weights it by its context. A plain insult
has weight 1, and the weight of a clause is the sum over all its paths.
"""

from collections.abc import Iterator
from enum import IntEnum, auto
from functools import reduce

from skyledger.llm.transducers import Acceptor, Arc, Transducer, compose


class Tag(IntEnum):
    """Word classes. The grammar emits the two ``PICKED_*`` tags to mark the word it selects."""

    OTHER = auto()
    INSULT = auto()
    SLIGHT = auto()
    THREAT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    PICKED_INSULT = auto()
    PICKED_THREAT = auto()


# English words and punctuation by class, plus the most common French, German and Spanish function
# words. A slight is only insulting when it targets someone. Other insults are learned from labels.
LEXICON = {
    Tag.INSULT: "idiot idiots moron morons imbecile cretin halfwit dimwit scum scumbag asshole",
    Tag.SLIGHT: "stupid dumb ugly fool jerk loser pathetic worthless disgusting useless freak pig",
    Tag.THREAT: "kill murder hurt stab shoot strangle punch torture",
    Tag.TARGET: "you your yourself him her them toi vous dich euch tú usted",
    Tag.NEGATION: "not no never nobody neither nor cannot pas jamais nicht nie kein keine nunca",
    Tag.REPORT: "said says told wrote writes called claimed quoted reported dit sagte dijo",
    Tag.QUOTE: '" “ ” „ « »',
    Tag.PAUSE: ", : but mais aber pero",
    Tag.STOP: ". ! ? ; 。",
}

# Maximum distance, in words, over which a target or negation applies.
_MAX_WORD_DISTANCE = 4
_INSULT_WEIGHTS = {Tag.INSULT: 1.0, Tag.SLIGHT: 0.2}
_THREAT_WEIGHT = 3.0
_AIMED_INSULT, _AIMLESS_THREAT = 4.0, 0.01
_NEGATED, _REPORTED = 0.05, 0.15
_PICKED_TAGS = (Tag.PICKED_INSULT, Tag.PICKED_THREAT)


def build_clause_grammar() -> Acceptor:
    """Build the weighted acceptor that scores a clause's tag sequence."""
    transducers = [
        Transducer(False, _insult_arcs),
        Transducer(False, _threat_arcs, final=float),
        Transducer(0, _target_arcs, final=lambda reach: float(reach >= 0)),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
    ]
    return Acceptor(
        reduce(compose, transducers), [tag for tag in Tag if tag not in _PICKED_TAGS]
    )


def _insult_arcs(picked: bool, tag: Tag) -> Iterator[Arc]:
    """Yield arcs that select at most one insult."""
    yield picked, tag, 1.0
    if tag in _INSULT_WEIGHTS and not picked:
        yield True, Tag.PICKED_INSULT, _INSULT_WEIGHTS[tag]


def _threat_arcs(picked: bool, tag: Tag) -> Iterator[Arc]:
    """Yield arcs that select exactly one threat, unless an insult was selected."""
    if tag != Tag.PICKED_INSULT:
        yield picked, tag, 1.0
    elif not picked:
        yield True, tag, 1.0
    if tag == Tag.THREAT and not picked:
        yield True, Tag.PICKED_THREAT, _THREAT_WEIGHT


def _target_arcs(reach: int, tag: Tag) -> Iterator[Arc]:
    """Yield arcs that upweight insults near a target and downweight threats not followed by one.

    A positive state counts down from the last target. A negative state is a lookahead: its path
    is only accepted if a target follows, and carries the extra weight that the target adds.
    """
    if tag == Tag.TARGET:
        yield _MAX_WORD_DISTANCE, tag, 1.0
    elif tag == Tag.PICKED_INSULT and reach > 0:
        yield 0, tag, _AIMED_INSULT
    elif tag == Tag.PICKED_INSULT:
        yield 0, tag, 1.0
        yield -_MAX_WORD_DISTANCE, tag, _AIMED_INSULT - 1
    elif tag == Tag.PICKED_THREAT:
        yield 0, tag, _AIMLESS_THREAT
        yield -_MAX_WORD_DISTANCE, tag, 1 - _AIMLESS_THREAT
    elif reach >= 0:
        yield max(reach - 1, 0), tag, 1.0
    elif reach < -1 and tag != Tag.PAUSE:
        yield reach + 1, tag, 1.0


def _negation_arcs(reach: int, tag: Tag) -> Iterator[Arc]:
    """Yield arcs that downweight the next few words after a negation, stopping at a pause."""
    next_state = {Tag.NEGATION: _MAX_WORD_DISTANCE, Tag.PAUSE: 0}.get(
        tag, max(reach - 1, 0)
    )
    yield next_state, tag, _NEGATED if reach and tag in _PICKED_TAGS else 1.0


def _reported_speech_arcs(state: tuple[bool, bool], tag: Tag) -> Iterator[Arc]:
    """Yield arcs that downweight quoted or reported speech, since it is not the author's own."""
    reported, quoted = state
    next_state = (
        (False, not quoted)
        if tag == Tag.QUOTE
        else (reported or tag == Tag.REPORT, quoted)
    )
    yield next_state, tag, (
        _REPORTED if (reported or quoted) and tag in _PICKED_TAGS else 1.0
    )
