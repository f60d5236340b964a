"""A weighted grammar of abusive clauses, composed of five transducers.

A lexicon maps a clause to a sequence of tags. The insult and threat transducers may rewrite
a tag to ``ATTACK``. The target, negation and reported-speech transducers then scale its
weight based on context. Each path marks exactly one attack, so a clause's weight is the sum
of its attack weights, or zero if it has none.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import ahocorasick

from airstrata.llm.transducers import Arc, Transducer

INSULT = "insult"
SLIGHT = "slight"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
VICTIM = "victim"
NEGATION = "negation"
REPORT = "report"
SPEAKER = "speaker"
CONTRAST = "contrast"
LINK = "link"
QUOTE = "quote"
PAUSE = "pause"
WORD = "word"
ATTACK = "attack"

# Words for each tag, in English, German, French and Spanish. A SLIGHT is an insult that also
# has a harmless meaning; a VICTIM is a target (an object pronoun) that may precede its verb;
# a LINK is a filler word allowed between the parts of a pattern.
LEXICON = {
    INSULT: """idiot idiots moron morons imbecile imbeciles cretin dimwit halfwit dumbass scumbag
        asshole assholes bastard bastards bitch arschloch vollidiot dummkopf schwachkopf
        connard connasse abruti crétin imbécile salaud idiota imbécil gilipollas cabrón""",
    SLIGHT: """stupid dumb pathetic worthless useless disgusting ugly loser losers scum trash
        garbage clown clowns fool fools jerk pig pigs vermin freak dumm blöd abschaum versager
        stupide ordure minable estúpido estúpida basura inútil payaso""",
    HARM: """kill murder stab strangle shoot hurt punch lynch töte töten umbringen tuer égorger
        matar mataré""",
    INTENT: "will i'll we'll gonna going shall should must werde werden vais allons voy vamos",
    TARGET: """you you're your yourself yourselves he he's him she she's her they they're them
        du tu toi tú usted eres""",
    VICTIM: "dich euch te vous",
    NEGATION: """not never no don't doesn't didn't isn't aren't wasn't weren't won't wouldn't
        nicht nie kein keine pas jamais nunca""",
    REPORT: """said says wrote writes called calls shouted yelled claimed quoted posted tweeted
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    SPEAKER: "i we ich wir je yo",
    CONTRAST: "but aber sondern mais pero sino",
    LINK: """a an is are was were be such so really very just total complete utter all bunch of
        to think bist ist seid ein eine es êtes est un une una""",
    QUOTE: '"',
    PAUSE: ", :",
}
TAGS = (*LEXICON, WORD, ATTACK)

# Base weights per attack type, followed by the context multipliers.
INSULT_WEIGHTS = {INSULT: 1.0, SLIGHT: 0.4}
THREAT_WEIGHT = 1.5
BARE_HARM_WEIGHT = 0.4
TARGETED_WEIGHT = 3.0
NEGATED_WEIGHT = 0.05
REPORTED_WEIGHT = 0.1

# The wildcard marks a stem, which matches with any suffix of up to _MAX_SUFFIX_LENGTH letters.
SUFFIX_WILDCARD = "*"
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 3

_TOKEN = re.compile(r"""[^\W_]+(?:'(?:ll|re|s|t)\b)?|[",:]""")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_QUOTATION = re.compile(r'"[^"\n]*"')
# Each replacement preserves the text length, so clause offsets stay valid.
_CHAR_REPLACEMENTS = {
    "İ": "I",
    "’": "'",
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
}
_FULL_WIDTH = re.compile("[\uff01-\uff5e]+")
# Characters used to obfuscate words: leetspeak substitutions and invisible characters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060"
_OBFUSCATION_CHARS = "".join(_LEETSPEAK_MAP) + _INVISIBLE_CHARS
_DEOBFUSCATION_TABLE = str.maketrans(_LEETSPEAK_MAP | dict.fromkeys(_INVISIBLE_CHARS))
# Matches the rest of a word, from the first obfuscation character that follows a letter.
_OBFUSCATED_SUFFIX = re.compile(
    rf"[{_OBFUSCATION_CHARS}](?<=[^\W\d_].)[\w{_OBFUSCATION_CHARS}]*"
)


def _insult_arcs(state: None, tag: str) -> Iterator[Arc]:
    yield tag, 1.0, state
    if tag in INSULT_WEIGHTS:
        yield ATTACK, INSULT_WEIGHTS[tag], state


class _ThreatState(NamedTuple):
    intended: bool = False
    has_victim: bool = False
    needs_victim: bool = False


def _threat_arcs(state: _ThreatState, tag: str) -> Iterator[Arc]:
    """Mark ``HARM`` as an attack only if it has a victim, with a higher weight after ``INTENT``.

    Matches ``INTENT? HARM TARGET``, or ``INTENT? VICTIM INTENT? HARM`` when the object comes
    first, allowing ``LINK`` tags in between. Downstream transducers see a ``VICTIM`` as a
    ``TARGET`` adjacent to its verb.
    """
    output_tag = TARGET if tag == VICTIM else tag
    if state.needs_victim:
        if output_tag in (TARGET, LINK):
            yield output_tag, 1.0, _ThreatState() if output_tag == TARGET else state
    elif tag == HARM:
        weight = THREAT_WEIGHT if state.intended else BARE_HARM_WEIGHT
        yield ATTACK, weight, _ThreatState(needs_victim=not state.has_victim)
        yield tag, 1.0, _ThreatState()
    elif tag == INTENT:
        yield LINK if state.has_victim else tag, 1.0, state._replace(intended=True)
    elif tag == VICTIM:
        yield output_tag, 1.0, state._replace(has_victim=True)
    else:
        yield tag, 1.0, state if tag in (LINK, NEGATION) else _ThreatState()


def _target_arcs(state: str, tag: str) -> Iterator[Arc]:
    """Upweight an attack if only linking words separate it from a target before or after it."""
    if tag == ATTACK:
        yield (
            (tag, TARGETED_WEIGHT, "idle")
            if state == "person"
            else (tag, 1.0, "unaimed")
        )
    elif tag == TARGET:
        yield tag, TARGETED_WEIGHT if state == "unaimed" else 1.0, "person"
    else:
        yield tag, 1.0, state if tag in (LINK, NEGATION, INSULT, SLIGHT) else "idle"


def _negation_arcs(negated: bool, tag: str) -> Iterator[Arc]:
    """Downweight negated attacks. Negation scope ends at the next ordinary word or comma."""
    weight = NEGATED_WEIGHT if negated and tag == ATTACK else 1.0
    yield tag, weight, tag == NEGATION or (
        negated and tag not in (WORD, SPEAKER, CONTRAST, PAUSE)
    )


class _ReportedSpeechState(NamedTuple):
    quoted: bool = False
    cited: bool = False
    after_speaker: bool = False


def _reported_speech_arcs(state: _ReportedSpeechState, tag: str) -> Iterator[Arc]:
    """Downweight attacks inside quotes or between a reporting verb and a ``CONTRAST`` tag.

    First-person reports such as "I said" are still attributed to the author.
    """
    weight = REPORTED_WEIGHT if tag == ATTACK and (state.quoted or state.cited) else 1.0
    cited = (state.cited and tag != CONTRAST) or (
        tag == REPORT and not state.after_speaker
    )
    yield tag, weight, _ReportedSpeechState(
        state.quoted != (tag == QUOTE), cited, tag == SPEAKER
    )


def _single_attack_arcs(seen: bool, tag: str) -> Iterator[Arc]:
    if not (seen and tag == ATTACK):
        yield tag, 1.0, seen or tag == ATTACK


def build_clause_transducer() -> Transducer:
    cascade = [
        Transducer(TAGS, None, _insult_arcs),
        Transducer(
            TAGS, _ThreatState(), _threat_arcs, lambda state: not state.needs_victim
        ),
        Transducer(TAGS, "idle", _target_arcs),
        Transducer(TAGS, False, _negation_arcs),
        Transducer(TAGS, _ReportedSpeechState(), _reported_speech_arcs),
        Transducer(TAGS, False, _single_attack_arcs, bool),
    ]
    return reduce(Transducer.then, cascade)


def normalize_text(text: str) -> str:
    """Lowercase ``text``, normalize quotes and deobfuscate words, preserving its length."""
    for char, replacement in _CHAR_REPLACEMENTS.items():
        text = text.replace(char, replacement)
    text = _FULL_WIDTH.sub(
        lambda match: unicodedata.normalize("NFKC", match[0]), text
    ).lower()
    return _OBFUSCATED_SUFFIX.sub(_deobfuscate, text)


def _deobfuscate(rest: re.Match) -> str:
    return rest[0].translate(_DEOBFUSCATION_TABLE).ljust(len(rest[0]))


def tokenize(text: str) -> list[str]:
    return _TOKEN.findall(normalize_text(text))


def get_matching_terms(word: str) -> list[str]:
    """Return the lexicon terms that would match ``word``: itself and its wildcard stems."""
    stem_lengths = range(
        max(len(word) - _MAX_SUFFIX_LENGTH, _MIN_STEM_LENGTH), len(word) + 1
    )
    return [word, *(word[:length] + SUFFIX_WILDCARD for length in stem_lengths)]


class Clause(NamedTuple):
    """A matched clause. Offsets are in code points and ``end`` is exclusive."""

    start: int
    end: int
    weight: float


class AbuseGrammar:
    """Clause matcher using the built-in lexicon plus custom ``insults`` (words or ``stem*`` patterns)."""

    def __init__(self, insults: Iterable[str] = ()):
        self._insults = frozenset(insults)
        self._tags = {
            word: tag for tag, words in LEXICON.items() for word in words.split()
        }
        self._tags |= {
            term.removesuffix(SUFFIX_WILDCARD): INSULT for term in self._insults
        }
        self._transducer = build_clause_transducer()
        self._heads = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word, tag in self._tags.items():
            if tag in (INSULT, SLIGHT, HARM):
                self._heads.add_word(word)
        self._heads.make_automaton()

    def clauses(self, text: str) -> list[Clause]:
        """Return the clauses of ``text`` that the grammar accepts, in order.

        Every accepting path needs an insult or harm keyword, so only clauses with one are scored.
        """
        text = normalize_text(text)
        match_starts = (last + 1 - length for last, length in self._heads.iter(text))
        keyword_starts = [
            start for start in match_starts if not (start and text[start - 1].isalnum())
        ]
        if not keyword_starts:
            return []
        boundaries = [
            0,
            *(match.end() for match in _CLAUSE_END.finditer(text)),
            len(text),
        ]
        quote_offsets = [
            offset
            for q in _QUOTATION.finditer(text)
            for offset in (q.start(), q.end() - 1)
        ]
        matched_clauses = []
        for clause_idx in sorted(
            {bisect_right(boundaries, offset) for offset in keyword_starts}
        ):
            start, end = boundaries[clause_idx - 1 : clause_idx + 1]
            quote_prefix = [QUOTE] * (bisect_left(quote_offsets, start) % 2)
            if weight := self._transducer.weight(
                [*quote_prefix, *self._tagged(text[start:end])]
            ):
                matched_clauses.append(Clause(start, end, weight))
        return matched_clauses

    def _tagged(self, clause: str) -> Iterator[str]:
        """Yield the clause's tags. Runs of ``WORD`` are collapsed, which doesn't affect the weight."""
        for tag, run in groupby(_TOKEN.findall(clause), self._tag):
            yield from [tag] if tag == WORD else (tag for _ in run)

    def _tag(self, token: str) -> str:
        is_custom_insult = not self._insults.isdisjoint(get_matching_terms(token))
        return INSULT if is_custom_insult else self._tags.get(token, WORD)
