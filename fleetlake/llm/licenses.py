"""License detection using templates with optional and variable regions, compiled to word-level automata."""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import license_templates
from fleetlake.llm.texts import map_texts, make_batch_mapper

NAME, TAG, WORDING = "name", "tag", "wording"

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(
    r'var;.*?match="(?:\.\{(?P<least>\d+),(?P<most>\d+)\}|(?P<choices>[\w\s.,|-]*))"',
    re.DOTALL,
)
_START_STATE = 0
_HALF_CONFIDENCE_WORDS = 4


def tokenize_license_text(text: str) -> list[bytes]:
    """Split `text` into normalized words for matching, ignoring ASCII case, punctuation and whitespace."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class Template(NamedTuple):
    """A template that assigns `label` to texts matching its `markup`. `kind` is the type of evidence it provides."""

    label: str
    kind: str
    markup: str


STANDARD_TEMPLATES = (
    *(
        Template(label, NAME, name)
        for label, name in license_templates.LICENSE_NAMES.items()
    ),
    *(
        Template(label, TAG, f"SPDX-License-Identifier: {tag}")
        for label, tag in license_templates.SPDX_IDS.items()
    ),
    *(
        Template(label, WORDING, wording)
        for label, wording in license_templates.LICENSE_TEXTS.items()
    ),
)


class Match(NamedTuple):
    """A span from `start_word` to `end_word` (exclusive). `fixed_words` counts the literal template words matched."""

    start_word: int
    end_word: int
    fixed_words: int


class Automaton:
    """A template compiled to a nondeterministic finite automaton (NFA) over words.

    Word transitions consume a specific word, and epsilon transitions skip optional regions. A wildcard state
    consumes any words, tracking their length in characters against its limits.
    """

    def __init__(self, markup: str):
        self._steps: list[dict[bytes, int]] = []
        self._skips: list[list[int]] = []
        self._limits: dict[int, tuple[int, int]] = {}
        self.mandatory: set[bytes] = set()

        state, optional_starts = self._new_state(), []
        for index, part in enumerate(_MARKUP_PATTERN.split(markup)):
            if index % 2 == 0:
                state = self._spell(state, part)
                self.mandatory.update(
                    () if optional_starts else tokenize_license_text(part)
                )
            elif part.startswith("beginOptional"):
                optional_starts.append(state)
                state = self._new_state(state)
            elif part == "endOptional" and optional_starts:
                state = self._new_state(state, optional_starts.pop())
            elif not (variable := _VARIABLE_PATTERN.fullmatch(part)):
                raise ValueError(f"Unsupported template markup <<{part}>>.")
            elif variable["most"]:
                wildcard_state = self._new_state(state)
                self._limits[wildcard_state] = int(variable["least"]), int(
                    variable["most"]
                )
                state = self._new_state(wildcard_state)
            else:
                state = self._new_state(
                    *(
                        self._spell(state, choice)
                        for choice in variable["choices"].split("|")
                    )
                )
        self._final = state

        initial_states = {
            state for state, _ in self._closure({(_START_STATE, 0): (0, 0)})
        }
        if (
            optional_starts
            or self._final in initial_states
            or initial_states & self._limits.keys()
        ):
            raise ValueError(
                "A template must close its regions, have mandatory words and not begin with free text."
            )
        self.first_words = {
            word for state in initial_states for word in self._steps[state]
        }

    def _new_state(self, *epsilon_sources: int) -> int:
        for state in epsilon_sources:
            self._skips[state].append(len(self._steps))
        self._steps.append({})
        self._skips.append([])
        return len(self._steps) - 1

    def _spell(self, state: int, text: str) -> int:
        for word in tokenize_license_text(text):
            if word not in self._steps[state]:
                self._steps[state][word] = self._new_state()
            state = self._steps[state][word]
        return state

    def _closure(self, runs: dict) -> dict:
        """Expand `runs` to its epsilon closure. Entries map (state, characters consumed) to (fixed words, start)."""
        pending = list(runs)
        while pending:
            state, consumed = key = pending.pop()
            if consumed >= self._limits.get(state, (0, 0))[0]:
                for next_key in ((target, 0) for target in self._skips[state]):
                    if runs[key] > runs.get(next_key, ()):
                        runs[next_key] = runs[key]
                        pending.append(next_key)
        return runs

    def _advance(self, runs: dict, word: bytes) -> dict:
        next_runs = {}
        for (state, consumed), (fixed_words, start) in runs.items():
            if word in self._steps[state]:
                next_runs[self._steps[state][word], 0] = fixed_words + 1, start
            elif (
                state in self._limits
                and (length := consumed + bool(consumed) + len(word.decode()))
                <= self._limits[state][1]
            ):
                next_runs[state, length] = fixed_words, start
        return self._closure(next_runs)

    def matches(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Find all template matches in a single pass, keeping the longest for each start position."""
        runs, matches_by_start = {}, {}
        for position, word in enumerate(words):
            if word in self.first_words:
                runs = self._closure({**runs, (_START_STATE, 0): (0, position)})
            if runs:
                runs = self._advance(runs, word)
                if (self._final, 0) in runs:
                    fixed_words, start = runs[self._final, 0]
                    matches_by_start[start] = Match(start, position + 1, fixed_words)
        return iter(matches_by_start.values())


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = STANDARD_TEMPLATES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and license `matches` in text order, each with its label and kind.

    A template matches only if every mandatory word appears exactly in its expected position. Null or empty texts
    have no words and no matches.
    """
    automata = [(template, Automaton(template.markup)) for template in templates]

    def scan_text(text: str) -> tuple[int, list[tuple]]:
        words = tokenize_license_text(text)
        distinct_words = set(words)
        return len(words), sorted(
            (*match, template.label, template.kind)
            for template, automaton in automata
            if automaton.mandatory <= distinct_words
            and not automaton.first_words.isdisjoint(distinct_words)
            for match in automaton.matches(words)
        )

    match_schema = "struct<start_word: bigint, end_word: bigint, fixed_words: int, label: string, kind: string>"
    return map_texts(
        docs,
        lambda: make_batch_mapper(scan_text),
        f"n_words bigint, matches array<{match_schema}>",
    )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels in `matches` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def match_confidence(matches: Column) -> Column:
    """Return a confidence score: 0 with no matches, approaching 1 as the highest `fixed_words` count grows."""
    max_fixed_words = F.coalesce(F.array_max(matches["fixed_words"]), F.lit(0))
    return 1 - F.exp(-max_fixed_words * (math.log(2) / _HALF_CONFIDENCE_WORDS))
